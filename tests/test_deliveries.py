"""Delivery after delivery: each counts exactly once, and the result is that of starting afresh."""

from collections import defaultdict

import pytest

from basketcast import cli
from basketcast.operators.features.table import FeatureOptions
from basketcast.operators.model.boosting import BoostingSettings, ReorderModel
from basketcast.plans import features
from basketcast.plans.recurring import ShopTableStore, predict_delivery_baskets
from basketcast.sources import deliveries
from basketcast.sources.tables import open_tables, read_table
from tests import shops
from tests.shops import WORKED_EXAMPLE
from tests.support import (
    best_basket,
    read_csv_rows,
    get_file_mtimes,
    collect_sorted_rows,
    write_rows,
    write_tables,
)

FAST_SETTINGS = BoostingSettings(rounds=3, max_depth=4)


@pytest.fixture(params=["job", "command line"])
def merge(request, spark, tmp_path):
    def run(data_dir, delivery_id=None):
        folder = f"{tmp_path}/stats"
        job = features.merge_user_product_stats
        if request.param == "job":
            return job(spark, data_dir, folder, delivery_id)
        flags = ["--delivery-id", delivery_id] if delivery_id else []
        cli.main(["run", job.__name__, data_dir, folder, *flags])
        return read_table(spark, f"{folder}/results", job.__name__)

    return run


def test_pair_statistics_take_every_new_delivery_and_no_replay(
    spark, merge, worked_shop, tmp_path
):
    def recomputed(*delivered):
        lines = [
            line
            for part in (WORKED_EXAMPLE["prior_lines"], *delivered)
            for line in part
        ]
        shop = write_tables(
            tmp_path / f"all-{len(lines)}", WORKED_EXAMPLE | {"prior_lines": lines}
        )
        return collect_sorted_rows(
            features.user_product_stats(spark, shop).drop("up_mean_gap")
        )

    first = WORKED_EXAMPLE["train_lines"]
    second = [(111, 20, 4, 1), (113, 40, None, 0)]
    # The later delivery comes without the old history, which must not be needed again.
    later = tmp_path / "later"
    write_rows(
        later / "order_headers.parquet",
        "order_headers",
        WORKED_EXAMPLE["order_headers"],
    )
    write_rows(later / "train_lines.parquet", "train_lines", second)

    merge(worked_shop)
    changes = merge(str(later)).select("user_id", "product_id", "change_kind")
    assert collect_sorted_rows(changes.where("change_kind != 'unchanged'")) == [
        (2, 20, "updated"),
        (4, 40, "inserted"),
    ]
    for replay in (str(later), worked_shop):
        assert collect_sorted_rows(merge(replay).drop("change_kind")) == recomputed(
            first, second
        )
    same_lines_anew = merge(str(later), "week 3").drop("change_kind")
    assert collect_sorted_rows(same_lines_anew) == recomputed(first, second, second)


def expected_baskets(spark, shop, model, delivered):
    orders = defaultdict(list)
    for row in model.score(model.features(open_tables(spark, shop))).collect():
        if row.eval_set == "test":
            orders[row.order_id, row.user_id].append(row)
    return sorted(
        (
            *(order_id, user_id, order_id in delivered, len(rows)),
            sum(row.up_orders for row in rows),
            " ".join(
                map(str, best_basket({row.product_id: row.score for row in rows}))
            ),
        )
        for (order_id, user_id), rows in orders.items()
    )


def test_raw_deliveries_are_merged_and_all_baskets_published_anew(spark, tmp_path):
    def deliver(name, records):
        numbered = [(number, *record) for number, record in enumerate(records)]
        folder = write_tables(tmp_path / name, shop | {"csv_records": numbered})
        orders = predict_delivery_baskets(
            spark, folder, f"{tmp_path}/out", None, name, FAST_SETTINGS
        )
        return collect_sorted_rows(orders)

    shop = shops.make_repeat_buyer_shop(users=80)
    # Made-up records, one of them deliberately damaged. Order 8 is a stored test order.
    first = [
        *[
            ("orders.csv", "9001,500,prior,1,1,12,"),
            ("orders.csv", "9002,500,train,2,1,12,3"),
        ],
        *[
            ("orders.csv", "9002,500,test,2,1,12,4"),
            ("orders.csv", "8,1,test,8,1,12,9"),
        ],
        *[
            ("order_lines.csv", text)
            for text in ("9001,77,1,0", "9001,77,1,0", "9001,3,x,0")
        ],
        *[
            ("products.csv", "77,New,1,0"),
            ("products.csv", "7,Moved to an unknown aisle,99,0"),
        ],
    ]
    second = [("order_lines.csv", "9001,5,2,0"), ("products.csv", "7,Moved back,2,0")]
    deliver("first", first)
    model_files = get_file_mtimes(tmp_path, "out/model/**/*")
    result = deliver("second", second)

    headers = [header for header in shop["order_headers"] if header[0] != 8]
    headers += [
        (9001, 500, "prior", 1, 1, 12, None),
        (9002, 500, "test", 2, 1, 12, 4.0),
    ]
    merged = shop | {
        "order_headers": [*headers, (8, 1, "test", 8, 1, 12, 9.0)],
        "prior_lines": [*shop["prior_lines"], *[(9001, 77, 1, 0)] * 2, (9001, 5, 2, 0)],
        "products": [*shop["products"], (77, "New", 1, 0)],
    }
    merged = write_tables(tmp_path / "merged", merged)
    model = ReorderModel.load(spark, f"{tmp_path}/out/model")
    assert result == expected_baskets(spark, merged, model, delivered=[])
    assert (9002, 500, False, 2, 3) in [row[:5] for row in result]

    stored = get_file_mtimes(tmp_path, "out/shop/**/*")
    assert deliver("first", first) == expected_baskets(
        spark, merged, model, delivered=[8, 9002]
    )
    assert get_file_mtimes(tmp_path, "out/shop/**/*") == stored
    assert get_file_mtimes(tmp_path, "out/model/**/*") == model_files
    assert read_csv_rows(tmp_path / "out/baskets.csv") == [
        (str(row[0]), row[-1]) for row in result
    ]

    intake = ShopTableStore(spark, f"{tmp_path}/out/shop").intake_folder("first")
    rejected = deliveries.read_ingestion_result(
        spark, deliveries.ORDER_LINES, intake
    ).rejected
    assert collect_sorted_rows(rejected) == [(6, "9001,3,x,0", "bad add_to_cart_order")]
