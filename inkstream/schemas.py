"""Field lists of the message values the jobs read and write."""

# The main job's fixed four-field value schema (article topic).
ARTICLE_FIELDS = ("articleID", "title", "content", "sourceDomain")
# Article-topic fields including the search-article extras.
ARTICLE_FULL_FIELDS = ("articleID", "title", "description", "content", "publishedDate", "url", "sourceDomain")
# Keyed headline records: id is the publisher's id.
HEADLINE_FIELDS = ("id", "headline", "url", "content")
# Search-topic records carry search articles without a source.
SEARCH_FIELDS = ("articleID", "title", "description", "content", "publishedDate", "url")

# Internal article schema used after normalisation.
ARTICLE_COLUMNS = ("article_id", "title", "description", "content", "published_at", "url", "source")
