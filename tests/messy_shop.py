"""A small shop dataset with many ties, boundary values, hot keys and malformed values.

All data, including the corrupted text, is synthetic.
"""

import json
import random
from datetime import timedelta

from tests.support import make_action, utc

USERS = [*range(1, 25), 2**40, -5]
PRODUCTS = [*range(60), 2**35]
CATEGORIES = [0, 5, 7, 9, 10, 11, 12, 13, 14, 15, 53, 100]
KEYWORDS = [
    "zorvik",
    "Zorvik",
    "zorvik ",
    "zorvik mini",
    "岚壶",
    " ",
    "a,b|c=d",
    "x\r\ny",
    "😀",
    "～",
]
GAP_SECONDS = [0, 0, 0, 1, 1, 2, 5, 20, 59, 60, 299, 300, 301, 1799, 1800, 1801, 7200]
START_TIMES = [
    "2019-08-31 23:59:58",
    "2019-09-01 00:00:00",
    "2019-09-08 06:59:30",
    "2019-09-15 00:00:00",
    "2019-09-15 23:55:00",
    "2019-09-22 23:59:00",
    "2019-09-24 09:30:00",
    "2019-09-24 23:40:00",
    "2019-09-30 23:30:00",
    "2019-10-03 12:00:00",
]
INVALID_DATES = [
    None,
    "",
    "2019-09-31",
    "2019-9-7",
    "2019-09-07 ",
    "2019-09-07\n",
    "0000-01-01",
    "２０１９-09-07",
]
INVALID_TIMES = [
    None,
    "",
    "junk",
    "2019-09-07 24:00:00",
    "2019-09-07 10:00:60",
    "2019-02-30 10:00:00",
    "2019-09-07T10:00:00",
    "2019-09-07 10:0:00",
    "2019-09-07 10:00:00.5",
    "2019-09-07 10:00:00\n",
    " 2019-09-07 10:00:00",
    "294247-01-10 04:00:54",
]
EDGE_CASE_TIMES = [
    "0001-01-01 0:00:00",
    "1582-10-10 12:00:00",
    "1969-12-31 23:59:59",
    "2019-03-10 2:30:00",
    "2019-11-03 5:30:00",
    "2019-11-03 6:30:00",
    "9999-12-31 23:59:59",
]


def make_messy_tables(seed=1):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    actions = _actions(rng)
    return {
        "user_visit_action": actions,
        "user_info": [
            {"user_id": user, **_make_profile(rng)}
            for user in USERS
            if user not in (3, 7)
        ]
        + [
            {
                "user_id": 7,
                "age": 33,
                "professional": "clerk",
                "city": "Varnoth",
                "sex": "female",
            }
        ],
        "user_changes": _make_user_changes(rng),
        "product_info": _make_products(rng),
        "city_info": [
            dict(
                city_id=n,
                city_name=name,
                province_id=n % 2,
                province_name="P",
                area=area,
            )
            for n, (name, area) in enumerate(
                zip("BAAÉC", ["north"] * 3 + ["North", None])
            )
        ],
        "ad_click_log": _make_click_log(rng),
        "ad_click_outbox": _make_outbox(rng),
        "session_archive": _make_archive(rng),
        "analysis_tasks": _tasks(),
    }


def _make_id_list(rng, ids):
    size = rng.choice([1, 1, 2, 2, 3, 3, 3, 25, 40])
    items = [str(rng.choice(ids)) for _ in range(size)]
    items += rng.choice([[], [], [], ["", " 5 ", "-1", "x", "007", "9" * 19, "5\t"]])
    return rng.choice([",".join(items)] * 9 + ["", ",", "-1"])


def _make_payload(rng):
    click = {
        "click_category_id": rng.choice(CATEGORIES),
        "click_product_id": rng.choice(PRODUCTS),
    }
    search = {"search_keyword": rng.choice([*KEYWORDS, ""])}
    transactions = [
        {
            f"{action_type}_category_ids": _make_id_list(rng, CATEGORIES),
            f"{action_type}_product_ids": _make_id_list(rng, PRODUCTS),
        }
        for action_type in ("order", "pay")
    ]
    partial_clicks = [{"click_product_id": 3}, {"click_category_id": 5}]
    combined = {**click, **search, **transactions[0], **transactions[1]}
    return rng.choice(
        [{}, *[click] * 6, *[search] * 3, *transactions, *partial_clicks, combined]
    )


def _make_session(rng, session_id, start_time, num_actions, users, pauses=GAP_SECONDS):
    event_time, page, rows = utc(start_time), 0, []
    for _ in range(num_actions):
        page = rng.choice([page % 7 + 1] * 4 + [page, 1, 0, 10, 99])
        partition_date = event_time + timedelta(days=rng.choice([0] * 12 + [1, 3, -1]))
        time_str = f"{event_time:%Y-%m-%d} {event_time.hour:{rng.choice(['d', '02d'])}}:{event_time:%M:%S}"
        fields = {
            "date": f"{partition_date:%Y-%m-%d}",
            "city_id": rng.randint(-1, 5),
            **_make_payload(rng),
        }
        rows += [
            make_action(session_id, time_str, page, rng.choice(users), **fields)
        ] * rng.choice([1] * 9 + [3])
        event_time += timedelta(seconds=rng.choice(pauses))
    return rows


def _actions(rng):
    rows = _make_session(rng, "crawler", "2019-09-22 12:00:00", 500, [7])
    rows += _make_session(
        rng, "burst", "2019-09-10 09:59:40", 45, [8], pauses=[0, 1, 1, 2]
    )
    rows += [
        make_action("copies", "2019-09-24 10:00:00", 2, 9, click_product_id=1)
    ] * 1000
    for i in range(120):
        user = rng.choice(USERS)
        users = rng.choice([[user]] * 8 + [[-1], [-1, user], [user, rng.choice(USERS)]])
        session_id = rng.choice(["s{}", "S{}", "s{} "]).format(i // 2)
        pauses = rng.choice([GAP_SECONDS, [0, 1, 2], [3, 10]])
        rows += _make_session(
            rng,
            session_id,
            rng.choice(START_TIMES),
            rng.choice([1, 2, 4, 8, 20]),
            users,
            pauses,
        )
    for i, products in enumerate(
        [range(10)] * 3 + [range(11), range(14), range(1, 15)]
    ):
        rows += [
            make_action(f"script{i}", START_TIMES[2], click_product_id=p)
            for p in products
        ]
    rows += [
        make_action(session, START_TIMES[3], user=user)
        for session in (None, "")
        for user in (-1, *USERS)
    ]
    rows += [make_action("s1", START_TIMES[3], date=day) for day in INVALID_DATES]
    rows += [make_action("s1", time, date="2019-09-07") for time in INVALID_TIMES]
    rows += [
        make_action("ageless", time, date="2019-09-07", **_make_payload(rng))
        for time in EDGE_CASE_TIMES
    ]
    rows += [
        make_action("misfiled", START_TIMES[3], date=day)
        for day in ("0001-01-01", "9999-12-31")
    ]
    rng.shuffle(rows)
    return rows


def _make_profile(rng):
    return {
        "username": rng.choice(["ann", "ann ", "", None, "o'hara\"; --"]),
        "name": rng.choice(["陶匣😀", "x" * 40_000, "", None]),
        "age": rng.choice([19, 20, 20, 30, 30, 30, 40, 50, 50, 51, -1, None]),
        "professional": rng.choice(["student", "student", "clerk", "Clerk", "", None]),
        "city": rng.choice(["Varnoth", "Varnoth", "Quillmere", "Varnoth ", "", None]),
        "sex": rng.choice(["female", "female", "male", "1", None]),
    }


def _make_user_changes(rng):
    rows = []
    for change_id in rng.sample(range(1000), 160):
        change_type = rng.choice(
            ["insert", "update", "update", "delete", "DELETE", None]
        )
        base_time = utc(rng.choice(START_TIMES))
        delay = rng.choice([0, 0, 0.5, 3600])
        row = {
            "change_id": change_id,
            "changed_at": base_time + timedelta(seconds=delay),
            "change_type": change_type,
            "user_id": rng.choice([*USERS[4:], 3, -1, 500, *[7] * 10]),
            **({} if change_type == "delete" else _make_profile(rng)),
        }
        rows += [row] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def _make_products(rng):
    statuses = [
        "0",
        "1",
        "-7",
        "2147483648",
        "1.0",
        "1e0",
        '"1"',
        "null",
        "true",
        "[1]",
        '{"a": 1}',
    ]
    extend_info_values = [
        *[f'{{"product_status": {status}}}' for status in statuses],
        *[
            f'{{"product_status": 1}}{suffix}'
            for suffix in (" x", "]", ",{}", "{}", "\n")
        ],
        '{"a": {"product_status": 1}}',
        '{"a": {"b": 1, "b": 2}, "product_status": 1, "_seal": "x"}',
        '[{"product_status": 1}]',
        "{'product_status': 1}",
        '{"Product_Status": 1}',
        '{"product_status": 1',
        "null",
        "1",
        "",
        None,
    ]
    return [
        {
            "product_id": n,
            "product_name": rng.choice(["p", "", None]),
            "extend_info": text,
        }
        for n, text in enumerate(extend_info_values * 2)
    ]


def _make_click_log(rng):
    messages = []
    for _ in range(900):
        event_time = utc(rng.choice(START_TIMES[6:8])) + timedelta(
            milliseconds=300_000 * rng.randint(-6, 6)
            + rng.choice([0, 0, 1, -1, 40_000])
        )
        user = rng.choice([*USERS, -1, 7, 7, 7, 7, 8, 8, 9, 9])
        city, ad = rng.randint(0, 6), rng.randint(0, 4)
        line = f"{round(event_time.timestamp() * 1000)} {user % 3} {city} {user} {ad}"
        clock_skew = rng.choice(
            [0, 0, 0, 1, 600, -600, 600.000001, -600.000001, 60_000, -3e7]
        )
        messages += [(event_time + timedelta(seconds=clock_skew), line)] * rng.choice(
            [1] * 9 + [2]
        )
    base_time = utc(START_TIMES[6])
    millis = round(utc(START_TIMES[6]).timestamp() * 1000)
    messages += [
        (base_time + timedelta(seconds=n), f"{millis} 9 1 77 1")
        for n in range(0, 80_000, 4000)
    ]
    edge_case_lines = [
        "",
        None,
        "1 2 3 4",
        "1 2 3 4 5 6",
        "1  2 3 4 5",
        "1 2 3 4 5\n",
        "1 2 3 4 x",
        "-1 2 3 4 5",
    ]
    edge_case_lines += [
        f"{timestamp} 2 3 4 5"
        for timestamp in ("-0", "007", 253402300799999, 253402300800000, "9" * 18)
    ]
    messages += [
        (base_time, line)
        for line in (*edge_case_lines, f"1 2 3 4 {'9' * 19}", f"{millis} -1 -2 -3 -4")
    ]
    messages.sort(key=lambda message: message[0])
    ids = rng.sample(range(10_000), len(messages))
    return [
        dict(message_id=n, received_at=received_at, line=line)
        for n, (received_at, line) in zip(ids, messages)
    ]


def _make_outbox(rng):
    times = [
        *START_TIMES[:3],
        "2019-09-30 10:00:59.999999",
        "1969-12-31 23:59:59.9995",
        "1970-01-01",
    ]
    ids = [1] * 8 + [2, 2, -3, 10**18, None]
    return [
        {
            "event_time": rng.choice([*map(utc, times), None]),
            **{
                field: rng.choice(ids)
                for field in ("province", "city", "user_id", "ad_id")
            },
        }
        for _ in range(200)
    ]


def _make_archive(rng):
    numbers = [
        "0",
        "1",
        "3",
        "20",
        "30",
        "31",
        "50",
        "61",
        "1801",
        "-4",
        "+5",
        " 5",
        "1.5",
        "1" * 10,
    ]
    values = {
        **dict.fromkeys(["visitLength", "stepLength", "age"], numbers),
        **dict.fromkeys(
            ["sessionid", "searchKeywords", "clickCategoryIds"], ["a,b", "a\nb", " "]
        ),
        **dict.fromkeys(
            ["professional", "sex", "city", "City", "homecity", "city "], ["x", "$1"]
        ),
        "startTime": [
            *EDGE_CASE_TIMES,
            *INVALID_TIMES[2:],
            "Mon Jul 01 10:33:30 UTC 2019",
        ],
    }

    def make_field():
        key = rng.choice(list(values))
        return rng.choice(
            [f"{key}={rng.choice(values[key])}"] * 6 + [key, f"{key}=", f"{key}=3=", ""]
        )

    records = [
        None,
        "",
        "|",
        *["|".join(make_field() for _ in range(25)) for _ in range(150)],
    ]
    return [{"record_id": n, "packed": record} for n, record in enumerate(records)]


def _tasks():
    base_params = {"startDate": "2019-09-01", "endDate": "2019-09-30"}
    param_overrides = [
        {},
        {},
        {"startAge": 20, "endAge": "50", "sex": "female", "extra": {"sex": "male"}},
        {"startAge": 20, "endAge": None},
        {"endAge": 20},
        {"startAge": 50, "endAge": 20},
        {"startAge": -1, "endAge": 20},
        {"endAge": 20.5},
        {"professionals": ",student,,Clerk,student", "cities": "Varnoth ,Quillmere"},
        {"sex": 1},
        {"sex": "male,female"},
        {"keywords": " ,岚壶", "categoryIds": 53},
        {"categoryIds": "005,,100"},
        {"categoryIds": "5, 53"},
        {"startDate": "0001-01-01", "endDate": "9999-12-31"},
        {"startDate": "2019-08-31", "endDate": "2019-09-01"},
        {"startDate": "2019-09-24", "endDate": "2019-09-23"},
        {"endDate": "2019-09-31", "startAge": "x"},
        {"startDate": "", "StartDate": "2019-09-01"},
    ]
    payloads = [
        json.dumps({**base_params, **overrides}) for overrides in param_overrides
    ]
    payloads += [
        None,
        "",
        "{}",
        "null",
        "7",
        f"[{payloads[0]}]",
        f"{payloads[0]} x",
        payloads[0][:-1],
    ]
    payloads += [payloads[0].replace('"', "'"), f"{payloads[0]},{payloads[0]}"]
    return [
        {"task_id": n, "task_params": payload} for n, payload in enumerate(payloads)
    ]
