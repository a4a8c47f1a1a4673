"""Explicit schemas. Nothing is inferred, so a file with a missing or all-null column cannot change a type."""

POSITIVE = "POSITIVE"
NEGATIVE = "NEGATIVE"
NEUTRAL = "NEUTRAL"
LABELS = (POSITIVE, NEGATIVE, NEUTRAL)

POST_FIELDS = (
    "id",
    "title",
    "text",
    "url",
    "author",
    "score",
    "num_comments",
    "created_at",
    "fetched_at",
)
POST = """id bigint, title string, text string, url string, author string, score bigint, num_comments bigint,
    created_at timestamp, fetched_at timestamp"""

SENTIMENT_FIELDS = ("sentiment_label", "sentiment_score")
SENTIMENT_SCHEMA = "sentiment_label string, sentiment_score double"

POSITION_FIELDS = ("partition_id", "msg_offset")
POSITION_SCHEMA = "partition_id bigint, msg_offset bigint"

CACHE_FIELDS = ("title", "author", "score", "num_comments", "post_type", "created_at")
CACHE_ENTRY_TYPE = (
    "struct<" + ", ".join(f"{name}: string" for name in CACHE_FIELDS) + ">"
)

STATS_FIELDS = ("last_batch_size", "last_batch_time", "avg_score", "total_posts_cached")
STATS_SCHEMA = """batch_id bigint, last_batch_size bigint, last_batch_time timestamp, avg_score double,
    total_posts_cached bigint"""

POLL_SCHEMA = "poll_id bigint, feed_id bigint, polled_at timestamp, ids array<bigint>"

TABLE_SCHEMAS = {
    "story_polls": POLL_SCHEMA,
    "busy_polls": POLL_SCHEMA,
    "item_fetches": "fetch_id bigint, item_id bigint, fetched_at timestamp, http_status int, body string",
    "post_messages": f"{POSITION_SCHEMA}, sent_at timestamp, msg_key binary, msg_value binary",
    "post_archive": f"row_id bigint, {POST}, {SENTIMENT_SCHEMA}, run_id bigint, batch_id bigint, written_at timestamp",
    "cache_entries": f"cache_key string, entry {CACHE_ENTRY_TYPE}, expires_at timestamp",
    "feature_requests": "entity_row_id bigint, post_id bigint, event_timestamp timestamp, front_page int",
    "api_calls": "call_id bigint, received_at timestamp, method string, path string, body string",
    "request_log": """request_id bigint, logged_at timestamp, method string, path string, status_code int,
        duration_s double""",
    "metric_samples": """series_id bigint, scraped_at timestamp, server_name string, metric string,
        endpoint string, method string, status_code int, le string, reading bigint""",
    "labeled_texts": "text_id bigint, text string, label string, held_out boolean",
    "sentiment_lexicon": "word string, polarity int",
    "model_pieces": "piece string, weight double",
}
