"""Compare validation and reporting jobs with brute-force Python results on edge-case data.

Expected values are computed independently of the reference SQL queries.
"""

import math
import statistics
from collections import Counter, defaultdict, namedtuple
from itertools import pairwise

import numpy as np
from pytest import approx

from basketcast.operators.features.names import MODEL_INPUTS
from basketcast.plans import evaluation, features, history, ingestion, insights
from basketcast.sources.schemas import TABLE_SCHEMAS
from tests import shops
from tests.support import best_basket, f1_of, collect_sorted_rows, write_tables

SHOP = {
    name: list(map(namedtuple(name, TABLE_SCHEMAS[name].names)._make, rows))
    for name, rows in shops.awkward_shop().items()
}
HEADERS = {header.order_id: header for header in SHOP["order_headers"]}
PRODUCTS = {product.product_id: product for product in SHOP["products"]}
HISTORY = [
    (HEADERS[row.order_id], row)
    for row in SHOP["prior_lines"]
    if row.order_id in HEADERS
]
OUTCOMES = {row for row in SHOP["external_scores"] if None not in row}


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def orders_by_customer():
    sorted_headers = sorted(
        HEADERS.values(), key=lambda header: (header.order_number, header.order_id)
    )
    return group_by_key((header.user_id, header) for header in sorted_headers)


def products_in(header):
    return {line.product_id for line_header, line in HISTORY if line_header == header}


def clip_score(score, eps=0.0):
    return min(max(score, eps), 1 - eps)


def within_rounding(value):
    return approx(value, rel=1e-9) if isinstance(value, float) else value


def assert_rows(result_df, expected):
    sorted_expected = sorted(
        expected, key=lambda row: [(value is not None, value) for value in row]
    )
    assert sorted_expected and collect_sorted_rows(result_df) == [
        tuple(map(within_rounding, row)) for row in sorted_expected
    ]


def test_input_violations(spark, awkward_shop):
    lines_by_set = {
        eval_set: SHOP[f"{eval_set}_lines"] for eval_set in ("prior", "train")
    }
    tagged_lines = [
        (eval_set, line) for eval_set, lines in lines_by_set.items() for line in lines
    ]
    user_orders = orders_by_customer().values()
    violations = {
        f"repeated_{eval_set}_product": [
            n > 1 for n in Counter(line[:2] for line in lines).values()
        ]
        for eval_set, lines in lines_by_set.items()
    }
    violations |= {
        "orphan_line": [line.order_id not in HEADERS for _, line in tagged_lines],
        "misfiled_line": [
            line.order_id in HEADERS and HEADERS[line.order_id].eval_set != eval_set
            for eval_set, line in tagged_lines
        ],
        "unknown_product": [
            line.product_id not in PRODUCTS for _, line in tagged_lines
        ],
        "unknown_aisle": [
            p.aisle_id not in dict(SHOP["aisles"]) for p in PRODUCTS.values()
        ],
        "unknown_department": [
            p.department_id not in dict(SHOP["departments"]) for p in PRODUCTS.values()
        ],
        "bad_eval_set": [
            h.eval_set not in ("prior", "train", "test") for h in HEADERS.values()
        ],
        "target_count": [
            sum(h.eval_set != "prior" for h in orders) != 1 for orders in user_orders
        ],
        "order_numbering": [
            any(h.order_number != n for n, h in enumerate(orders, 1))
            for orders in user_orders
        ],
        "missing_gap": [h.order_number > 1 and h[-1] is None for h in HEADERS.values()],
        "empty_order": [
            h.eval_set == "prior" and not products_in(h) for h in HEADERS.values()
        ],
    }
    expected = [(rule, sum(flags)) for rule, flags in violations.items()]
    assert all(count for _, count in expected)
    assert_rows(ingestion.validate_inputs(spark, awkward_shop), expected)


def test_inferred_types(spark, tmp_path):
    # Synthetic records; the last five are deliberately blank, a header, too short or badly quoted.
    csv_lines = [
        ' 7 ,2147483648,1.5,"a,b"\r',
        '"-2147483648",NA,9223372036854775808,1',
        '"",3,4,1e3',
    ]
    csv_lines += [
        None,
        "",
        "order_id,product_id,add_to_cart_order,reordered",
        "x,y,z",
        'x,"y,z,w',
    ]
    records = [(index, "order_lines.csv", line) for index, line in enumerate(csv_lines)]
    assert_rows(
        ingestion.infer_csv_types(
            spark, write_tables(tmp_path, {"csv_records": records})
        ),
        [
            ("order_lines.csv", 1, 1, 2, 0, 0, "int"),
            ("order_lines.csv", 2, 1, 2, 0, 0, "bigint"),
            ("order_lines.csv", 3, 0, 1, 2, 0, "double"),
            ("order_lines.csv", 4, 0, 1, 0, 2, "string"),
        ],
    )


def test_category_codes(spark, awkward_shop):
    columns = {
        "aisles": "aisle",
        "departments": "department",
        "order_headers": "eval_set",
        "products": "product_name",
    }
    expected = []
    for table, column in columns.items():
        labels = {row[0]: getattr(row, column) for row in SHOP[table]}
        codes = {
            label: n for n, label in enumerate(sorted(set(labels.values()) - {None}), 1)
        }
        expected += [
            (column, row_id, label, codes.get(label))
            for row_id, label in labels.items()
        ]
    assert_rows(ingestion.encode_categories(spark, awkward_shop), expected)


def test_audit_reorder_flags(spark, awkward_shop):
    order_numbers = group_by_key(
        ((h.user_id, line.product_id), h.order_number) for h, line in HISTORY
    )
    expected = []
    for header, line in HISTORY:
        key = header.user_id, line.product_id
        if line.reordered != (
            header.order_number > (first_order := min(order_numbers[key]))
        ):
            expected.append(
                (
                    *key,
                    header.order_id,
                    header.order_number,
                    line.reordered,
                    first_order,
                )
            )
    assert_rows(history.audit_reorder_flags(spark, awkward_shop), expected)


def test_score_quality(spark, awkward_shop):
    scores_by_label = group_by_key(
        (row.reordered, clip_score(row.score)) for row in OUTCOMES
    )
    likelihoods = [
        abs(1 - row.reordered - clip_score(row.score, 1e-15)) for row in OUTCOMES
    ]
    expected = (
        len(OUTCOMES),
        len(scores_by_label[1]),
        sum(not 0 <= row.score <= 1 for row in OUTCOMES),
        -np.log(likelihoods).mean(),
        np.mean([(clip_score(row.score) - row.reordered) ** 2 for row in OUTCOMES]),
        np.mean(
            [
                (pos > neg) + (pos == neg) / 2
                for pos in scores_by_label[1]
                for neg in scores_by_label[0]
            ]
        ),
    )
    assert_rows(evaluation.score_quality(spark, awkward_shop), [expected])


def test_score_calibration(spark, awkward_shop):
    bins = group_by_key(
        (min(math.floor(10 * clip_score(row.score)), 9), row) for row in OUTCOMES
    )
    expected = []
    for bin_index, rows in bins.items():
        positives = sum(r.reordered for r in rows)
        mean_score = np.mean([clip_score(r.score) for r in rows])
        expected.append(
            (bin_index, len(rows), positives, mean_score, positives / len(rows))
        )
    assert_rows(evaluation.score_calibration(spark, awkward_shop), expected)


def test_basket_f1(spark, awkward_shop):
    expected = []
    for order_id, rows in group_by_key((row.order_id, row) for row in OUTCOMES).items():
        predicted = set(best_basket({row.product_id: row.score for row in rows}))
        actual = {row.product_id for row in rows if row.reordered} or {None}
        sizes = len(predicted), len(actual), len(predicted & actual)
        expected.append((order_id, *sizes, f1_of(predicted, actual)))
    assert_rows(evaluation.basket_f1(spark, awkward_shop), expected)


def test_cutoff_sweep(spark, awkward_shop):
    orders = group_by_key((row.order_id, row) for row in OUTCOMES).values()
    actual_baskets = [
        {row.product_id for row in rows if row.reordered} for rows in orders
    ]
    expected = []
    for percent in range(1, 100):
        baskets = [
            {row.product_id for row in rows if row.score > percent / 100}
            for rows in orders
        ]
        mean_f1 = np.mean(list(map(f1_of, baskets, actual_baskets)))
        expected.append(
            (percent, sum(map(len, baskets)), baskets.count(set()), mean_f1)
        )
    assert_rows(evaluation.cutoff_sweep(spark, awkward_shop), expected)


def test_compare_basket_rules(spark, awkward_shop):
    reorders = group_by_key(
        (row.order_id, row.product_id) for row in SHOP["train_lines"] if row[-1]
    )
    metrics_by_rule = defaultdict(list)
    for user_id, orders in orders_by_customer().items():
        lines = [
            (h.order_number, line.product_id)
            for h, line in HISTORY
            if h.user_id == user_id
        ]
        order_numbers = [
            header.order_number for header in orders if header.eval_set == "prior"
        ]
        if not lines or not order_numbers:
            continue
        counts = Counter(product for _, product in lines)
        scores = {
            product: count / (1 + max(order_numbers))
            for product, count in counts.items()
        }
        baskets_by_rule = {
            "none": set(),
            "all_history": set(counts),
            "last_order": {
                product for number, product in lines if number == max(lines)[0]
            },
            "cutoff": {product for product, score in scores.items() if score > 0.19},
            "best_f1": set(best_basket(scores)),
        }
        for header in (header for header in orders if header.eval_set == "train"):
            for rule, basket in baskets_by_rule.items():
                metrics_by_rule[rule].append(
                    (f1_of(basket, reorders[header.order_id]), len(basket) or 1)
                )
    expected = [
        (rule, len(metrics), *np.mean(metrics, axis=0))
        for rule, metrics in metrics_by_rule.items()
    ]
    assert_rows(evaluation.compare_basket_rules(spark, awkward_shop), expected)


def test_backtest(spark, awkward_shop):
    f1_by_step = defaultdict(list)
    for orders in orders_by_customer().values():
        purchase_counts = Counter()
        for step, purchased in enumerate(filter(None, map(products_in, orders)), 1):
            predicted = {
                product
                for product, count in purchase_counts.items()
                if 100 * count > 19 * step
            }
            f1_by_step[step].append(f1_of(predicted, purchased & set(purchase_counts)))
            purchase_counts.update(purchased)
    expected = [
        (step, len(f1s), np.mean(f1s)) for step, f1s in f1_by_step.items() if step > 1
    ]
    assert_rows(evaluation.backtest_baskets(spark, awkward_shop), expected)


def test_repurchase_intervals(spark, awkward_shop):
    intervals = defaultdict(list)
    for orders in orders_by_customer().values():
        days = np.cumsum([header.days_since_prior_order or 0 for header in orders])
        purchases = (
            (p, day)
            for h, day in zip(orders, days, strict=True)
            for p in products_in(h)
        )
        for product, purchase_days in group_by_key(purchases).items():
            intervals[product] += [
                later - earlier for earlier, later in pairwise(purchase_days)
            ]
    expected = [
        (product, len(days), np.mean(days), statistics.median(days), max(days))
        for product, days in intervals.items()
        if days
    ]
    assert_rows(insights.repurchase_intervals(spark, awkward_shop), expected)


def test_repeat_purchase_curves(spark, awkward_shop):
    expected = []
    for product, users in group_by_key(
        (line.product_id, h.user_id) for h, line in HISTORY
    ).items():
        counts = Counter(users).values()
        for purchase_number in range(1, max(counts) + 1):
            buyers = sum(n >= purchase_number for n in counts)
            repeat_buyers = sum(n > purchase_number for n in counts)
            expected.append(
                (
                    product,
                    purchase_number,
                    buyers,
                    repeat_buyers,
                    repeat_buyers / buyers,
                )
            )
    assert_rows(insights.repeat_purchase_curve(spark, awkward_shop), expected)


def test_candidate_coverage(spark, awkward_shop):
    candidates = {(header.user_id, line.product_id) for header, line in HISTORY}
    coverage = defaultdict(list)
    for order_id, product in {line[:2] for line in SHOP["train_lines"]}:
        if order_id in HEADERS and HEADERS[order_id].eval_set == "train":
            department = (
                PRODUCTS[product].department_id if product in PRODUCTS else None
            )
            coverage[department].append(
                (HEADERS[order_id].user_id, product) in candidates
            )
    expected = [
        (key, len(flags), sum(flags), np.mean(flags)) for key, flags in coverage.items()
    ]
    assert_rows(insights.candidate_coverage(spark, awkward_shop), expected)


def test_feature_profile(spark, awkward_shop):
    expected = []
    for eval_set, job in (("train", features.train_set), ("test", features.test_set)):
        rows = job(spark, awkward_shop).collect()
        for feature in MODEL_INPUTS:
            values = [row[feature] for row in rows if row[feature] is not None]
            stats = (
                min(values),
                max(values),
                statistics.fmean(values),
                statistics.pstdev(values),
            )
            expected.append(
                (eval_set, feature, len(rows), len(rows) - len(values), *stats)
            )
    assert_rows(insights.feature_profile(spark, awkward_shop), expected)
