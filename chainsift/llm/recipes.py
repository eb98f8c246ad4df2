"""The pipeline's target data mixture. Edit it here or pass a custom recipe to ``sample_mixture``."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from chainsift.llm.mixing import MixtureLevel, MixtureRecipe, mapped
from chainsift.llm.token_counts import load_automaton, piece_counts

# Curated sources by domain. All other sources are treated as web text.
CURATED_SOURCES = {
    "wikis": ("src1", "src2", "src3"),
    "books": ("src4", "src5"),
    "forums": ("src6", "src7", "src8", "src9"),
}
DOMAIN_WEIGHTS = {"web": 0.55, "wikis": 0.2, "books": 0.15, "forums": 0.1}
LANGUAGE_WEIGHTS = {"en": 3.0}


def build_pretraining_recipe() -> MixtureRecipe:
    """Build a recipe sampling 60% of the corpus by domain, language and source, up to 2 epochs."""
    source_domains = {
        source: domain
        for domain, sources in CURATED_SOURCES.items()
        for source in sources
    }
    domain = coalesce(
        mapped(col("source").cast("string"), source_domains, "string"), lit("web")
    )
    levels = [
        MixtureLevel(domain, DOMAIN_WEIGHTS),
        MixtureLevel(col("lang"), LANGUAGE_WEIGHTS),
        MixtureLevel(col("source")),
    ]
    return MixtureRecipe(levels, share=0.6, max_epochs=2)


def document_token_count() -> Column:
    """Return a document's WordPiece token count, the unit used for mixture budgets."""
    return piece_counts(load_automaton())["n_tokens"]
