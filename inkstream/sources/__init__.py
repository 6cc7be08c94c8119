"""Sources: message topics (Kafka or recorded files), feeds over HTTP or replay, collections."""
