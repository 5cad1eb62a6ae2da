"""Train the article extractor's block classifier on pages labelled with their main text."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendloom.llm.html_blocks import parse_page
from lendloom.llm.main_text import WEIGHTS, BlockFeatures, compute_block_features
from lendloom.llm.tasks import text_udf
from lendloom.scratch import materialize

SAMPLE_PAGES = 10_000

_BLOCKS_SCHEMA = "blocks array<struct<line: string, features: array<double>>>"


def fit_block_weights(
    pages: DataFrame, sample_pages: int = SAMPLE_PAGES, reg_param: float = 1e-3
) -> BlockFeatures:
    """Fit ``extract_main_text`` weights by logistic regression on about ``sample_pages`` pages.

    An ``html`` block is labelled as content if it equals a line of the page's ``text``. Sampling is
    hash-based. Duplicate pages and pages with a null in either column are dropped, and other
    columns are ignored. Returns the default weights unless the sample contains both classes.
    """
    labelled = (
        pages.select("html", "text")
        .dropna()
        .withColumn("page", F.xxhash64("html", "text"))
    )
    in_sample = F.pmod("page", F.lit(max(labelled.count(), 1))) < sample_pages
    training_df = materialize(
        _build_training_data(materialize(labelled.where(in_sample).distinct()))
    )
    if training_df.select("label").distinct().count() < 2:
        return WEIGHTS
    model = LogisticRegression(regParam=reg_param).fit(training_df)
    return BlockFeatures(model.intercept, *model.coefficients.toArray().tolist())


def _extract_block_features(html: str) -> list[tuple[str, list[float]]]:
    """Return each block's text and features, excluding the bias term."""
    page = parse_page(html)
    return [
        (block.text, [float(feature) for feature in features])
        for block, (_, *features) in zip(page.blocks, compute_block_features(page))
    ]


def _build_training_data(sample: DataFrame) -> DataFrame:
    features_udf = text_udf(
        sample.sparkSession,
        lambda htmls: {"blocks": list(map(_extract_block_features, htmls))},
        _BLOCKS_SCHEMA,
    )
    featurized = sample.select("page", features_udf("html").alias("described"))
    blocks = featurized.select("page", F.inline("described.blocks"))
    lines = F.explode(F.array_distinct(F.split("text", "\n")))
    content_lines = sample.select("page", lines.alias("line"), F.lit(1).alias("label"))
    return blocks.join(content_lines, ["page", "line"], "left").select(
        array_to_vector("features").alias("features"),
        F.zeroifnull("label").alias("label"),
    )
