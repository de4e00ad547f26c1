"""Restaurant sales and public sentiment analysis on Apache Spark."""

from menumood.config import Config
from menumood.operators.enrichment import enrich
from menumood.operators.quality import validate
from menumood.operators.selections import Selection, filtered_view
from menumood.session import build_session
from menumood.sources.enriched import read_enriched, write_enriched
from menumood.sources.lexicon import default_lexicon
from menumood.sources.raw_csv import read_posts, read_sales

__all__ = [
    "Config",
    "Selection",
    "build_session",
    "default_lexicon",
    "enrich",
    "filtered_view",
    "read_enriched",
    "read_posts",
    "read_sales",
    "validate",
    "write_enriched",
]
