"""Small synthetic test tables that deliberately include invalid rows and malformed lines."""

import math
import random
from datetime import date, datetime, time, timedelta

# The last two IDs sort differently by code point than by UTF-16 code unit.
EDGE_CASE_POST_IDS = [
    "a",
    "A ",
    "",
    'quote"and,comma',
    "two\nlines",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\N{ROCKET}",
]
EDGE_CASE_BIZ_TYPES = [
    None,
    "",
    "A",
    " A2",
    "a02",
    "A13\n",
    "A1234567890",
    "\N{ROCKET}7",
    "A\N{FULLWIDTH DIGIT ONE}",
    "Z" * 3000,
]
HEADER = "date,post_id,biz_type,periods,amount"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# DST skips an hour on this date in some time zones. Slots are timezone-naive and must be unaffected.
_DST_TRANSITION_DATE = date(2020, 3, 8)
_CONSTANT_POSTS = {"flat": 7, "idle": 0, "minus": -1, "nil": None}
_OPENING_SLOTS = {
    "A": [1, 2, 20, 21, 24, 48],
    "B": [18, 19, 20],
    "K-shift": [10, 11],
    "L-workdays": [30, 32],
}


def dates(first: date, last: date) -> list[date]:
    return [first + timedelta(days) for days in range((last - first).days + 1)]


def make_simple_calendar(
    first: date = date(2019, 7, 1), last: date = date(2020, 12, 31)
) -> list[tuple]:
    return [(day, "WN" if day.weekday() < 5 else "SN") for day in dates(first, last)]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate all input tables deterministically."""
    rng = random.Random(7)
    calendar = _make_calendar()
    history = _make_history(rng, dict(calendar))
    slot_template = _make_slot_template(rng)
    day_keys = sorted({row[:2] for row in slot_template})
    day_without_slots = (date(2020, 11, 5), "only", None)
    return {
        "work_calendar": calendar,
        "volume_history": history,
        "slot_template": slot_template,
        "day_template": [(*key, rng.choice([None] * 9 + [4])) for key in day_keys[3:]]
        + [day_without_slots],
        "raw_predictions": _make_predictions(rng, slot_template),
        "volume_updates": _make_updates(rng, history),
        "volume_lines": _make_file_lines(),
        "network_weights": _make_weights(rng),
    }


def _make_calendar() -> list[tuple]:
    day_types = dict(make_simple_calendar(date(2019, 7, 20), date(2020, 12, 30)))
    for day in day_types:
        if day.month % 2 == 0 and day.day in (9, 10, 11):
            day_types[day] = {9: "NH", 10: "SS", 11: "WS"}[day.day]
    for month in (3, 10, 11, 12):
        day_types |= {
            date(2020, month, day): code
            for day, code in enumerate([None, "XX", "wn", "WN ", ""], 14)
        }
        del day_types[date(2020, month, 24)]
    return list(day_types.items())


def _make_history(rng: random.Random, calendar: dict) -> list[tuple]:
    rows = []
    for day in dates(date(2019, 7, 15), date(2020, 12, 3)):
        is_non_working_day = calendar.get(day) in ("SN", "NH", "SS")
        growth = 1 + (day - date(2019, 7, 15)).days / 900
        for post, slots in _OPENING_SLOTS.items():
            if _is_data_gap(post, day, is_non_working_day) or rng.random() < 0.05:
                continue
            scale = (
                growth
                * (0.2 if is_non_working_day else 1)
                * (2 if post == "K-shift" and day >= date(2020, 5, 1) else 1)
            )
            rows += [
                (
                    day,
                    post,
                    f"{post[0]}{type_number}",
                    slot,
                    round(scale * _compute_slot_volume(slot) * rng.uniform(0.8, 1.2)),
                )
                for slot in slots
                for type_number in range(1, 3 if post == "A" else 2)
                if rng.random() < 0.97
            ]
    for row in rng.sample(rows, 60):
        null_index = rng.randrange(5)
        rows += [
            row,
            row[:null_index] + (None,) + row[null_index + 1 :],
            row[:3] + (rng.choice([0, 49, 99, -3]), 2),
        ]
    rows += [row[:4] + (rng.choice([-7, 150]),) for row in rng.sample(rows, 30)]
    rows += [
        (date(2020, 10, 6), "A", biz_type, 20, 1) for biz_type in EDGE_CASE_BIZ_TYPES
    ]
    rows += [
        (date(2020, month, 5), post, "X1", 20, 3)
        for post in EDGE_CASE_POST_IDS
        for month in (7, 10, 11)
    ]
    for day in dates(date(2020, 8, 1), date(2020, 11, 3)):
        rows += [
            (day, post, "C1", 5, amount) for post, amount in _CONSTANT_POSTS.items()
        ]
    rows += [
        (date(2019, 8, 3), "B", None, 19, 5),
        (date(2019, 8, 5), "early", "E1", 7, 9),
    ]
    rows += [(None, "dateless", "D1", 1, 1)]
    rows += [(date(2021, 2, 1), "B", "B1", 18, 4), (None, None, None, None, None)]
    rows += [(_DST_TRANSITION_DATE, "A", "A1", slot, 1) for slot in range(3, 8)]
    rng.shuffle(rows)
    return rows


def _compute_slot_volume(slot: int) -> int:
    return 60 - 2 * abs(slot - 22)


def _is_data_gap(post: str, day: date, is_non_working_day: bool) -> bool:
    """Return True for February 2020 (all posts), June (post B) and non-working days (post L-workdays)."""
    return (
        day.month == 2
        or (post == "B" and day.month == 6)
        or (post == "L-workdays" and is_non_working_day)
    )


def _make_slot_template(rng: random.Random) -> list[tuple]:
    slots_by_post = (
        _OPENING_SLOTS
        | {post: [20] for post in EDGE_CASE_POST_IDS}
        | {"new": [20, 40], "idle": [5, 6], "minus": [5]}
    )
    return [
        (day, post, slot, rng.choice([None] * 30 + [12]))
        for day in dates(date(2020, 10, 1), date(2020, 12, 31))
        for post, slots in slots_by_post.items()
        if rng.random() < 0.97
        for slot in slots
    ]


def _make_predictions(rng: random.Random, slot_template: list[tuple]) -> list[tuple]:
    def sample_amount(force_invalid: bool) -> float | None:
        invalid_values = [None, math.nan, math.inf, -math.inf]
        return (
            rng.choice(invalid_values)
            if force_invalid or rng.random() < 0.05
            else rng.uniform(-5, 90)
        )

    last_day_by_run = {
        2: date(2020, 10, 31),
        5: date(2020, 11, 10),
        11: date(2020, 10, 20),
    }
    rows = [
        (run, day, post, slot, sample_amount(force_invalid=day.day == run))
        for run, last_day in last_day_by_run.items()
        for day, post, slot, _ in slot_template
        if day <= last_day and rng.random() < 0.9
    ]
    extremes = enumerate([1e19, 2.0**63, 4e18, -1e30, -0.9, 0.9, 1e-300], 1)
    return rows + [
        (run, date(2020, 9, 30), "extreme", slot, x)
        for slot, x in extremes
        for run in (1, 2, 5, 11)
    ]


def _make_updates(rng: random.Random, history: list[tuple]) -> list[tuple]:
    keys = [row[:4] for row in rng.sample(history, 120)]
    keys += [(date(2020, 11, 7), "late", "L1", slot) for slot in (0, 1, 48)]
    keys += [
        (None, "A", "A1", 1),
        (date(2020, 3, 8), None, "A1", 5),
        (date(2020, 3, 8), "A", None, 5),
    ]
    keys += [
        (_DST_TRANSITION_DATE, f"night {slot}", "N1", slot) for slot in range(3, 8)
    ]
    rows = []
    for update_id, key in enumerate(keys * 3, -100):
        slot_end = datetime.combine(key[0] or date(2020, 1, 1), time()) + timedelta(
            minutes=30 * (key[3] or 0)
        )
        delay = timedelta(
            seconds=rng.choice([-900.5, -0.25, 60, 86_400, 86_400.75, 86_401, 9e6])
        )
        amount = rng.choice([None, -2, 0, 8, 31])
        withdrawn = rng.choice([True, False, None])
        rows.append((update_id, slot_end + delay, *key, amount, withdrawn))
    rows += rng.sample(rows, 40)
    rng.shuffle(rows)
    return rows


def _make_file_lines() -> list[tuple]:
    edge_case_dates = [
        "2020/02/09",
        "2020/2/30",
        "2019/2/29",
        "2020-3-9",
        "2020/1/001",
        "",
    ]
    edge_case_dates += ["0999/1/1", "1000/1/1", "9999/12/31"]
    edge_case_slots = ["0", "00", "01", "48", "49", "048", "", "9:30", "+1", " 1"]
    edge_case_amounts = [
        "",
        "-",
        "-0",
        "3.5",
        "+3",
        "9" * 18,
        "9" * 19,
        "\N{FULLWIDTH DIGIT ONE}",
        "7\n",
        "7\r\r",
        '"1,204"',
    ]
    raw_lines = [
        BYTE_ORDER_MARK + HEADER + "\r",
        "",
        "\r",
        HEADER,
        " ",
        BYTE_ORDER_MARK * 2 + HEADER,
        HEADER.upper(),
    ]
    raw_lines += ["2020/3/9,A,A1,17,5\r"] * 2 + [BYTE_ORDER_MARK + "2020/3/9,A ,,17,5"]
    raw_lines += ["2020/3/9,,A1,99,x", ",,,,", ",,,,,,,"]
    raw_lines += [
        "2020/3/9;A;A1;17;5",
        "2020/3/9,A,A1",
        "2020/3/9,A,A1,17,5," + "pasted note " * 400,
    ]
    raw_lines += [f"{day},B,B1,17,5" for day in edge_case_dates]
    raw_lines += [f"2020/3/9,B,B1,{slot},5" for slot in edge_case_slots]
    raw_lines += [f"2020/3/9,B,B1,17,{amount}" for amount in edge_case_amounts]
    files = {
        "first.csv": raw_lines,
        "sent again.csv": raw_lines,
        "header_only.csv": [HEADER],
        "junk.csv": ["junk"],
    }
    return [
        (name, line_number, text)
        for name, lines in files.items()
        for line_number, text in enumerate(lines, 1)
    ]


def _make_weights(rng: random.Random) -> list[tuple]:
    """Generate weights for a small neural network, randomly omitting some."""
    return [
        (layer, unit, source, rng.uniform(-1, 1))
        for layer, (num_inputs, num_units) in enumerate([(11, 6), (6, 4), (4, 2)], 1)
        for unit in range(1, num_units + 1)
        for source in range(num_inputs + 1)
        if rng.random() < 0.9
    ]
