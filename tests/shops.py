"""Small test datasets. All rows, including the malformed records, are synthetic."""

from __future__ import annotations

import random

# Four customers whose expected features are computed by hand in the tests.
WORKED_EXAMPLE = {
    "aisles": [(1, "fruit"), (2, "milk"), (3, "tea")],
    "departments": [(1, "produce"), (2, "drinks")],
    "products": [
        (10, "Apple", 1, 1),
        (11, 'Pear, 3" wide', 1, 1),
        (20, "Whole Milk", 2, 2),
        (30, "Thé Vert", 3, 2),
        (40, "Plum", 1, 1),
    ],
    "order_headers": [
        (101, 1, "prior", 1, 0, 8, None),
        (105, 1, "prior", 2, 1, 9, 7.0),
        (103, 1, "prior", 3, 2, 10, 14.0),
        (110, 1, "train", 4, 3, 11, 5.0),
        (102, 2, "prior", 1, 2, 10, None),
        (106, 2, "prior", 2, 3, 11, 0.0),
        (111, 2, "test", 3, 4, 12, 30.0),
        (104, 3, "prior", 1, 6, 20, None),
        (112, 3, "train", 2, 6, 21, 3.0),
        (107, 4, "prior", 1, 5, 15, None),
        (113, 4, "test", 2, 5, 16, 9.0),
    ],
    "prior_lines": [
        (101, 10, 1, 0),
        (101, 20, 2, 0),
        (105, 10, 1, 1),
        (105, 11, 2, 0),
        (103, 11, 1, 1),
        (103, 10, 2, 1),
        (102, 20, 1, 0),
        (102, 30, 2, 0),
        (106, 20, 1, 1),
        (106, 10, 2, 0),
        (104, 10, 1, 0),
        (107, 30, 1, 0),
    ],
    "train_lines": [(110, 10, 1, 1), (110, 40, 2, 0), (112, 20, 1, 0)],
}

EDGE_CASE_NAMES = [
    *(
        None,
        "",
        " ",
        "NA",
        "null",
        "\\N",
        "Tea",
        "tea",
        "tea ",
        " tea",
        "tea",
        "#7",
        "007",
    ),
    *('"', '""', '"quoted"', 'a "b", c', ",", "ends in \\", '\\"', "a\tb", "'"),
    *(
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
        "\n",
        "\r",
        "ends\r\n",
        "a\n\nb",
        "nul\0byte",
    ),
    *("café", "café", "﻿mark", "Ｌ", "\U0001f34b", " ", "long " * 3000),
]

MALFORMED_RECORDS = {
    "orders.csv": [
        "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,"
        "days_since_prior_order\r",
        *(
            None,
            "",
            "\r",
            " ",
            "1,2,prior,1,0,9,",
            "1,2,prior,1,0,9,\r",
            "1,2,prior,1,0,9,7\r\r",
        ),
        *(
            '3,2,"train, late",2,NA,"", 7.50 ',
            "4,2, Test ,3,-1,09,-0.5",
            "5,2,NA,3,1,1,1",
        ),
        *(
            "6,2,prior,3,1,1,7.",
            "7,2,prior,3,1,1,.5",
            "8,2,prior,3,1,1,1e3",
            "9,2,prior,3,1,1,NaN",
        ),
        *(
            "10,2,prior,3,1,1," + "9" * 400,
            "11,2,prior,2147483648,1,1,1",
            "12,,prior,1,1,1,1",
        ),
        *(
            "9223372036854775807,-9223372036854775808,prior,1,,,",
            "9223372036854775808,1,x,1,,,",
        ),
    ],
    "order_lines.csv": [
        *(
            "order_id,product_id,add_to_cart_order,reordered",
            "1,2,3,1",
            "1,2,3,1",
            '"1"," 2 ",,00',
        ),
        *(
            "1,2,3",
            "1,2,3,1,",
            "1,2,3,2",
            "1,2,3,",
            "1,2,+3,1",
            "1,2,３,1",
            "1,2,3.0,1",
        ),
        *(
            '1,2,"3,1',
            '1,2,3",1',
            '1,2, "3",1',
            '1,2,"3" ,1',
            "1,2, ,1",
            "1,2, NA,1",
            '1,2,"NA",1',
        ),
        *(
            "1,2,\t3,1",
            "1,2,3 4,1",
            "1,2,-,1",
            "1,2,-3,-0",
            "1,2," + "0" * 40 + "3,1",
            ",,,",
        ),
    ],
    "products.csv": [
        *(
            "product_id,product_name,aisle_id,department_id",
            "1,First try,1,1",
            "1,Second try,2,1",
        ),
        *(
            "1,Broken try,x,1",
            "2,,1,1",
            '900,"Pear, 3"" wide",1,1',
            '901,"ends in \\",1,1',
        ),
        *(
            '902,"""",1,1',
            "903,  padded  ,1,1",
            '904,3" wide,1,1',
            '905,"a"b,1,1',
            "906,a,b,1,1",
        ),
        *(
            "907,a\rb ,1,1",
            '908,"' + 'x,""' * 5000 + '",1,1',
            "909,Plum,NA,1",
            '910,"",1,1',
        ),
    ],
    "notes.txt": ["1,2,3,1"],
}


def awkward_shop(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate edge-case data that satisfies only the input tables' required constraints."""
    rng = random.Random(seed)
    product_ids = [*range(1, len(EDGE_CASE_NAMES) - 1), -5, 2**62]
    product_pool = [*product_ids, 999, *[1] * 25, *[2, 3] * 6]

    def maybe_null(value):
        return None if rng.random() < 0.2 else value

    order_ids = iter(rng.sample([*range(-20, 300), *range(2**62, 2**62 + 300)], 620))
    headers = []
    for user_id in [-1, 0, *range(2**40, 2**40 + 38)]:
        prior_count = 45 if user_id == 0 else rng.choice([0, 1, 1, 2, 4, 8])
        order_numbers = [
            rng.choice([n, n, n, n - 1, n + 3, 0]) for n in range(1, prior_count + 1)
        ]
        eval_sets = rng.choice(
            [["train"]] * 4 + [["test"]] * 3 + [[], ["Test"], ["train ", "test"]]
        )
        eval_sets = ["train", "train", "test"] if user_id == 0 else eval_sets
        orders = [("prior", n) for n in order_numbers] + [
            (eval_set, prior_count + 1) for eval_set in eval_sets
        ]
        gaps = rng.choice([[0.0], [0.0, 0.25, 7.0, 30.0], [0.0, 0.25, 7.0, 30.0]])
        for eval_set, order_number in orders:
            time_fields = (
                maybe_null(rng.randrange(7)),
                maybe_null(rng.randrange(24)),
                maybe_null(rng.choice(gaps)),
            )
            headers.append(
                (next(order_ids), user_id, eval_set, order_number, *time_fields)
            )

    def make_lines(eval_set: str) -> list[tuple]:
        orders = [
            row[0] for row in headers if row[2] == eval_set or rng.random() < 0.1
        ] + [555_555]
        rows = [
            (order_id, rng.choice(product_pool), maybe_null(position), rng.randrange(2))
            for order_id in orders
            for position in range(1, rng.choice([1, 2, 4, 9]))
        ]
        return rows + rng.sample(rows, len(rows) // 10) + rows[:1] * 70

    edge_scores = [
        None,
        -0.2,
        -0.0,
        0.0,
        0.01,
        0.07,
        0.19,
        0.29,
        1 / 3,
        0.5,
        2 / 3,
        0.99,
        1.0,
        1.3,
    ]
    scores = [(0, 1, None, 1), (1, 7, 1 / 3, 0), (2, 7, 2 / 3, 1), (3, 7, 0.0, 0)]
    for order_id in range(2**50, 2**50 + 25):
        for product_id in rng.sample(
            [*product_ids, 999], rng.choice([1, 2, 3, 5, 9, 35])
        ):
            score = rng.choice([rng.choice(edge_scores), rng.random() ** 3])
            scores.append((order_id, product_id, score, maybe_null(rng.randrange(2))))

    records = [
        (name, text) for name, texts in MALFORMED_RECORDS.items() for text in texts
    ]
    return {
        "aisles": list(enumerate(EDGE_CASE_NAMES[:20])),
        "departments": [(1, "Tea"), (2, "Tea"), (3, None), (8, "unused")],
        "products": [
            (product_id, name, rng.randrange(26), rng.randrange(1, 5))
            for product_id, name in zip(product_ids, EDGE_CASE_NAMES, strict=True)
        ],
        "order_headers": headers,
        "prior_lines": make_lines("prior"),
        "train_lines": make_lines("train"),
        "external_scores": scores + rng.sample(scores, 30) + scores[-1:] * 50,
        "csv_records": [(index, *record) for index, record in enumerate(records)],
    }


def make_repeat_buyer_shop(
    users: int = 300, orders: int = 8, seed: int = 1
) -> dict[str, list[tuple]]:
    """Generate data in which each customer usually buys three staples and rarely other products."""
    rng = random.Random(seed)
    tables = {
        "aisles": [(aisle, f"aisle {aisle}") for aisle in range(5)],
        "departments": [(0, "everything")],
        "products": [
            (product, f"product {product}", product % 5, 0) for product in range(50)
        ],
        "order_headers": [],
        "prior_lines": [],
        "train_lines": [],
    }
    for user_id in range(users):
        seen = set()
        for order_number in range(1, orders + 1):
            order_id = user_id * orders + order_number
            eval_set = (
                "prior"
                if order_number < orders
                else "test" if user_id % 4 == 0 else "train"
            )
            gap = float(rng.randrange(31)) if order_number > 1 else None
            tables["order_headers"].append(
                (order_id, user_id, eval_set, order_number, 1, 12, gap)
            )
            basket = [
                p
                for p in range(50)
                if rng.random() < (0.8 if p in get_staple_products(user_id) else 0.03)
            ]
            if eval_set != "test":
                rows = [
                    (order_id, p, position, int(p in seen))
                    for position, p in enumerate(basket, 1)
                ]
                tables[f"{eval_set}_lines"] += rows
            seen.update(basket)
    return tables


def get_staple_products(user_id: int) -> set[int]:
    """Return the IDs of the products a customer buys regularly in the repeat-buyer dataset."""
    return {(7 * user_id + offset) % 50 for offset in (0, 11, 23)}
