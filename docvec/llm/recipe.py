"""Production configuration for the corpus operators."""

import os

from pyspark.sql import functions as F

from docvec.llm.mixing import MixtureLevel
from docvec.llm.tokens import Vocabulary
from docvec.llm.url_filter import ALLOW, BLOCK

CONTEXT_LENGTH = 4096
NUM_SHARDS = 8
SHARD_DIMENSIONS = ("lang", "source", "size")
NUM_NEIGHBOURS = 20
QUERY_ID_STRIDE = 20

# Each rule is (host, path, verdict).
URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]

# Sources by curated domain. All other sources default to "web".
CURATED_SOURCES = {
    "reference": ("src10", "src11", "src12", "src13", "src14", "src15"),
    "books": ("src16", "src17", "src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 0.55, "reference": 0.25, "books": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
OTHER_LANGUAGE_WEIGHT = 0.05


def build_mixture_levels() -> list[MixtureLevel]:
    """Build the mixture hierarchy: domain, then language, then equally weighted sources."""
    domain_cases = [
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in CURATED_SOURCES.items()
    ]
    return [
        MixtureLevel(F.coalesce(*domain_cases, F.lit("web")), DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Return the training vocabulary in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return Vocabulary(path, end_id=2)
