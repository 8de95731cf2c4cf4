"""Market price estimates for all sales of known size, age and borough."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelframe.operators.features import market_rows
from parcelframe.operators.regression import design, fit_ols, model_rows, prediction

ESTIMATE_COLUMNS = ["borough_name", "neighborhood", "block", "lot", "address", "gross_square_feet", "building_age", "sale_date",
                    "sale_price", "is_market_sale"]


def price_estimates(analysis: DataFrame) -> DataFrame:
    """Every sale that the full price model can value, with ``estimated_price`` and, for market sales, ``price_ratio``.

    The model is fitted on all market sales of known size, age and borough: one pass over them gives the cross
    products, and only these reach the driver.  Other sales, such as transfers between relatives, are then valued by
    the same terms.  A borough without any such market sale has no estimate.
    """
    fitted = model_rows(market_rows(analysis))
    boroughs = sorted(r[0] for r in fitted.select("borough_name").distinct().collect())
    terms = design(fitted, boroughs[1:])
    _, coefficients, _ = fit_ols(fitted, terms)
    sized = analysis.where(F.col("borough_name").isNotNull() & (F.col("gross_square_feet") > 100) & F.col("building_age").between(0, 200))
    estimate = F.when(F.col("borough_name").isin(boroughs), F.pow(F.lit(10.0), prediction(terms, coefficients)))
    return (sized.withColumn("log_sqft", F.log10("gross_square_feet")).withColumn("estimated_price", estimate)
            .select(*ESTIMATE_COLUMNS, "estimated_price",
                    F.when(F.col("is_market_sale"), F.col("sale_price") / F.col("estimated_price")).alias("price_ratio")))
