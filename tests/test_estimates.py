import math
from collections import defaultdict

import numpy as np

from parcelframe.operators.estimates import price_estimates
from parcelframe.plans import inputs


def test_estimates_follow_the_market(spark, data_root):
    analysis = inputs.analysis(spark, f"{data_root}/sf0.001")
    got = price_estimates(analysis).collect()
    sized = [r for r in analysis.collect() if r.borough_name and (r.gross_square_feet or 0) > 100 and r.building_age is not None
             and 0 <= r.building_age <= 200]
    assert len(got) == len(sized) and any(not r.is_market_sale for r in got)
    ratios = defaultdict(list)
    for r in got:
        if r.is_market_sale:
            ratios[r.borough_name].append(math.log10(r.price_ratio))
        else:
            assert r.price_ratio is None
    assert all(abs(np.mean(x)) < 1e-6 for x in ratios.values())
    # The same fit by NumPy over all market rows.
    market = [r for r in sized if r.is_market_sale]
    boroughs = sorted({r.borough_name for r in market})
    terms = lambda r: [math.log10(r.gross_square_feet), r.building_age, *(r.borough_name == b for b in boroughs)]
    fit, *_ = np.linalg.lstsq(np.array([terms(r) for r in market], float), np.log10([r.sale_price for r in market]), rcond=None)
    for r in got[::50]:
        assert math.isclose(r.estimated_price, 10 ** float(np.dot(terms(r), fit)), rel_tol=1e-6)


def test_boroughs_without_market_sales_have_no_estimate(spark):
    # Made-up sales: one borough has only a transfer without a price, and some rows can't be valued.
    schema = ("borough_name string, neighborhood string, block long, lot long, address string, gross_square_feet double, "
              "building_age double, sale_date timestamp_ntz, sale_price double, is_market_sale boolean")
    row = lambda borough, area, age, price: (borough, None, 1, 1, None, area, age, None, price, bool(price and price >= 100))
    rows = [row("Bronx", 1000.0, 10.0, 5e5), row("Bronx", 2000.0, 20.0, 9e5), row("Bronx", 1500.0, 50.0, 6e5), row("Queens", 1000.0, 10.0, 0.0),
            row("Bronx", 1000.0, 10.0, None), row("Bronx", 50.0, 10.0, 5e5), row(None, 1000.0, 10.0, 5e5), row("Bronx", 1000.0, -1.0, 5e5)]
    got = price_estimates(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == 5 and {r.borough_name for r in got if r.estimated_price is None} == {"Queens"}
    same = [r.estimated_price for r in got if (r.borough_name, r.gross_square_feet, r.building_age) == ("Bronx", 1000.0, 10.0)]
    assert len(same) == 2 and same[0] == same[1]
    assert all(r.estimated_price is None for r in price_estimates(spark.createDataFrame(rows[3:4], schema)).collect())
