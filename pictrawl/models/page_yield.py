"""Model how quickly each search engine's yield of new images decays, to choose a pagination depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictrawl.engines import FILTERED_SEARCH_ENGINES, Engines
from pictrawl.operators.ordered import with_row_number
from pictrawl.operators.url_sets import count_new_urls_per_page
from pictrawl.schemas import CAPTURE_ORDER, CRAWL_KEY


def fit_yield_curves(
    captures: DataFrame, engines: Engines = FILTERED_SEARCH_ENGINES
) -> DataFrame:
    """Fit ``fraction of new URLs = intercept + slope * ln(rank in the crawl)`` per engine by least squares.

    The fit needs only moments, so it takes a single aggregation. It is null if no crawl has a second page.
    """
    pages = count_new_urls_per_page(captures, engines, CRAWL_KEY).filter("n_urls > 0")
    x = F.ln("rank")
    y = F.col("n_new") / F.col("n_urls")
    slope = F.regr_slope(y, x)
    sum_squared_errors = F.abs(F.regr_syy(y, x) - slope * F.regr_sxy(y, x))
    return (
        with_row_number(pages, CRAWL_KEY, CAPTURE_ORDER, "rank")
        .groupBy("engine")
        .agg(
            F.count("*").alias("n_pages"),
            F.regr_intercept(y, x).alias("intercept"),
            slope.alias("slope"),
            F.sqrt(sum_squared_errors / F.count("*")).alias("rmse"),
        )
    )
