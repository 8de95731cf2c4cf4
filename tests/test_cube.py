from itertools import product
from statistics import fmean, median

from parcelframe.operators.cube import FILTERS, filter_cube
from parcelframe.plans import strict


def brute(rows):
    """Figures of every selection, each from the rows that match it."""
    out = {}
    for chosen in product(*[sorted({r[i] for r in rows} - {None}) + [None] for i in range(5)]):
        prices = [r[5] for r in rows if all(c is None or c == v for c, v in zip(chosen, r))]
        if prices:
            out[chosen] = (len(prices), round(sum(prices), 2), round(fmean(prices), 2), round(median(prices), 2))
    return out


def test_every_selection_of_small_rows(spark):
    # Made-up sales with missing filter values, repeats and even and odd numbers of prices.
    rows = [("A", "g", "Fall", "low", "Q1", 10.0), ("A", "g", "Fall", "low", "Q1", 10.0), ("A", None, "Fall", "high", "Q2", 900.0),
            ("B", "h", None, "low", None, 30.5), (None, None, None, None, None, 7.0), ("B", "g", "Winter", "high", "Q1", 500.0)]
    got = filter_cube(spark.createDataFrame(rows, ", ".join(f"{f} string" for f in FILTERS) + ", sale_price double")).collect()
    assert {tuple(r)[:5]: tuple(r)[5:] for r in got} == brute(rows) and len(got) == len(brute(rows))


def test_one_filter_gives_the_dashboard_totals(spark, data_root):
    folder = f"{data_root}/sf0.001"
    cube = [r.asDict() for r in strict.dashboard_filter_cube(spark, folder).collect()]
    one = {(f, r[f]): (r["sales"], r["total_price"], r["mean_price"]) for r in cube for f in FILTERS
           if r[f] is not None and sum(r[g] is not None for g in FILTERS) == 1}
    assert one == {(r["dimension"], r["value"]): (r["sales"], r["total_price"], r["mean_price"])
                   for r in strict.dashboard_totals(spark, folder).collect()}
    assert [r["sales"] for r in cube if not any(r[f] for f in FILTERS)] == [strict.strict_table(spark, folder).count()]
