"""DataFrame operators. Stateless ones accept tables and streams alike."""
