"""Checks kept per year: re-checking the rewritten years finds the same as checking all."""

import random
from collections import Counter

import pytest

from stratum.operators.quality import QualityGateError
from stratum.plans.year_checks import check_all_years, recheck_years, reject_faults, year_report

FACT = "order_id string, order_item_id int, order_year int, customer_key long, product_key long"


def plain_report(rows):
    """The report worked out row by row."""
    repeated = {line for line, n in Counter(r[:2] for r in rows).items() if n > 1}
    found = {}
    for year in [None, *{r[2] for r in rows}]:
        own = [r for r in rows if year in (None, r[2])]
        found["gold_fact_customer_fk", year] = sum(r[3] not in range(5) for r in own)
        found["gold_fact_product_fk", year] = sum(r[4] not in range(3) for r in own)
        found["gold_fact_unique_line", year] = len({r[:2] for r in own} & repeated)
    return found


def as_dict(report):
    rows = report.collect()
    assert all(r.passed == (r.observed == 0) for r in rows)
    found = {(r.check, r.order_year): r.observed for r in rows}
    assert len(found) == len(rows)
    return found


def test_rechecked_years_equal_a_full_check(spark):
    rng = random.Random(4)
    customers, products = spark.range(5).toDF("customer_key"), spark.range(3).toDF("product_key")

    def some_rows(years, n):
        return [(f"o{rng.randrange(60)}", rng.randrange(2), rng.choice(years), rng.choice([None, *range(6)]), rng.randrange(4))
                for _ in range(n)]

    before = some_rows([2016, 2017, 2018, 2019], 70)
    findings = check_all_years(spark.createDataFrame(before, FACT), customers, products)
    assert as_dict(year_report(findings)) == plain_report(before)
    # 2017 gets other rows, 2018 loses all, 2020 is new
    after = [r for r in before if r[2] in (2016, 2019)] + some_rows([2017, 2020], 40)
    again = recheck_years(spark.createDataFrame(after, FACT), customers, products, [2017, 2018, 2020],
                          spark.createDataFrame(before, FACT), findings)
    assert as_dict(year_report(again)) == plain_report(after)
    full = check_all_years(spark.createDataFrame(after, FACT), customers, products)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, full.collect()))


def test_one_error_names_every_failed_check_and_year(spark):
    customers, products = spark.range(5).toDF("customer_key"), spark.range(3).toDF("product_key")
    empty = year_report(check_all_years(spark.createDataFrame([], FACT), customers, products))
    assert as_dict(empty) == plain_report([])
    reject_faults(empty)
    faulty = spark.createDataFrame([("a", 1, 2017, 1, 1), ("a", 1, 2018, None, 1)], FACT)
    with pytest.raises(QualityGateError, match="customer_fk in 2018.*customer_fk in all years.*line in 2017.*line in 2018"):
        reject_faults(year_report(check_all_years(faulty, customers, products)))
