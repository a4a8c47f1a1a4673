"""API route definitions and request path matching."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, substr, substring_index, when

from threadtone.functions.text import parse_integer


@dataclass(frozen=True)
class Route:
    """An API endpoint. A trailing ``{id}`` in its template matches one non-empty path segment."""

    name: str
    method: str
    template: str

    def has_path(self) -> Column:
        """Check whether the row's ``path`` matches this route, regardless of HTTP method."""
        path = col("path")
        prefix = self.template.removesuffix("{id}")
        if prefix == self.template:
            return path == self.template
        segment = substr(path, lit(len(prefix) + 1))
        return path.startswith(prefix) & (path != prefix) & ~segment.contains("/")

    def is_called(self) -> Column:
        """Check whether both ``path`` and ``method`` match this route."""
        return self.has_path() & (col("method") == self.method)


PREDICT = Route("predict", "POST", "/api/v1/predict")
BATCH_PREDICT = Route("batch_predict", "POST", "/api/v1/batch_predict")
POST = Route("post", "GET", "/api/v1/posts/{id}")
STATS = Route("stats", "GET", "/api/v1/stats")
METRICS = Route("metrics", "GET", "/metrics")
DOCS = Route("docs", "GET", "/docs")
ROUTES = (PREDICT, BATCH_PREDICT, POST, STATS, METRICS, DOCS)


def route_template() -> Column:
    """Return ``path`` with any post id replaced by ``{id}``, so that all lookups share one metric series."""
    return when(POST.has_path(), POST.template).otherwise(col("path"))


def requested_post_id() -> Column:
    """Parse the post id from the last segment of ``path``; null if it is not an integer."""
    return parse_integer(substring_index("path", "/", -1))
