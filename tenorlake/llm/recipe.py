"""The target training mixture for the built-in jobs. Edit it to describe your own sources."""

from __future__ import annotations

from pyspark.sql import functions as F

from tenorlake.llm.mixing import Level, Mixture

# The sources of each curated domain. Every other source counts as web text.
DOMAIN_SOURCES = {
    "news": ("src10", "src11", "src12", "src13", "src14", "src15"),
    "books": ("src16", "src17", "src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 50, "news": 25, "books": 25}
LANGUAGE_WEIGHTS = {"en": 40, "de": 20, "es": 20, "fr": 20}


def standard_mixture(share: float, max_epochs: int) -> Mixture:
    """Build the default mixture: weighted by domain, then by language, then uniform by source."""
    domain_cases = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    levels = [
        Level(F.coalesce(*domain_cases, F.lit("web")), DOMAIN_WEIGHTS),
        Level("lang", LANGUAGE_WEIGHTS),
        Level("source"),
    ]
    return Mixture(levels, share=share, max_epochs=max_epochs)
