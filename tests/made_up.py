"""Small raw tables covering edge cases. All places, messages and reports are synthetic test data."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import utc, wall
from tocsin.plans import reports, weather

NAN = float("nan")

# Local dates shortly before the DST transitions in autumn (03:00 occurs twice) and spring (03:00 is skipped).
AUTUMN = wall("2024-10-25")
SPRING = wall("2025-03-28")


def with_row_numbers(rows: list[tuple]) -> list[tuple]:
    return [(row_number, *row) for row_number, row in enumerate(rows, start=1)]


def make_area(area_id: str | None, *communities: str | None) -> dict:
    return {
        "area_id": area_id,
        "communities": [
            community and {"area_id": community} for community in communities
        ],
    }


def make_weather_reading(address: str | None, time: datetime, **overrides) -> dict:
    measures = (
        dict.fromkeys(weather.NUMERIC_COLUMNS, 1.0)
        | {"conditions": "Clear"}
        | overrides
    )
    location = {"city_address": address, "city_latitude": 50.0, "city_longitude": 30.0}
    time_fields = {
        "day_datetime": f"{time:%Y-%m-%d}",
        "hour_datetime": f"{time:%H:%M:%S}",
    }
    return (
        location
        | time_fields
        | {f"hour_{name}": value for name, value in measures.items()}
    )


def make_weather_payload(days: dict[str, list[dict]]) -> str:
    return json.dumps(
        {
            "cost": 1,
            "days": [{"datetime": day, "hours": hours} for day, hours in days.items()],
        }
    )


def make_payload_hour(hour: int, **overrides) -> dict:
    return (
        dict.fromkeys(weather.NUMERIC_COLUMNS, 2.0)
        | {"datetime": f"{hour:02d}:00:00", "conditions": "Fog"}
        | overrides
    )


def make_article_page(
    body: str, date: str = "March 5, 2025", title: str = "<h1>Review</h1>"
) -> str:
    content = f'<div id="printable-area"><div class="entry dynamic-entry-content">{body}</div></div>'
    return f'<html><body>{title}<h6 class="gb-text">{date}</h6>{content}</body></html>'


def edge_case_texts() -> list[str | None]:
    """Return strings that are prone to corruption in a CSV or JSON round trip."""
    fragments = [*'"\\,;\n\r \t#ї🙂\ufeff\0', '""', '\\"', "\r\n", "\\N", "null"]
    rng = random.Random(10)
    return [
        None,
        "",
        *fragments,
        *("".join(rng.choices(fragments, k=4)) for _ in range(400)),
    ]


def _generate_alerts(rng: random.Random) -> dict[str, list]:
    tree = [
        (
            "12",
            "Перша область",
            [make_area("120", "1200", None, "777"), None, {"area_id": "121"}],
        ),
        ("22", "Друга область", [make_area(None, "2200", "777"), make_area("888")]),
        ("31", "м. Місто", None),
        ("40", "Тиха область", []),
        ("564", "м. Містечко", []),
        ("1293", "м. Селище", None),
        ("50", "Чужа область", [make_area("888")]),
        ("9999", "Перша область", [make_area("120", "999")]),
        ("60", "м", []),
    ]
    history = [
        ("Перша обл.", wall("2024-10-25 00:10"), wall("2024-10-25 11:00")),
        ("Перша обл.", wall("2024-10-26 23:50"), wall("2024-10-27 04:10")),
        ("Друга обл.", wall("2024-10-27 03:05"), wall("2024-10-27 03:50:00.5")),
        ("Місто", wall("2024-10-26 10:00"), wall("2024-10-27 10:00")),
        ("Місто", wall("2024-11-01 10:00"), wall("2024-11-02 10:00:00.000001")),
        ("Місто", wall("2024-11-03 00:30"), wall("2024-11-03 02:30")),
        ("Місто", wall("2025-03-09 01:30"), wall("2025-03-09 02:30")),
        ("Місто", wall("2024-10-28 10:00"), wall("2024-10-28 10:00")),
        ("Місто", wall("2024-10-28 10:00"), wall("2024-10-28 09:00")),
        ("Місто", None, wall("2024-10-28 09:00")),
        ("місто ", wall("2024-10-28 10:00"), wall("2024-10-28 10:30")),
        ('a;"b"\nc', wall("2024-10-28 10:00"), wall("2024-10-28 10:30")),
        ("", wall("2024-10-28 10:00"), wall("2024-10-28 10:30")),
        (None, wall("2024-10-28 10:00"), wall("2024-10-28 10:30")),
    ]
    for _ in range(150):
        start = AUTUMN + timedelta(hours=1, seconds=rng.randrange(20 * 86400))
        name = rng.choice(["Перша обл.", "Перша обл.", "Друга обл.", "Місто"])
        history.append(
            (name, start, start + timedelta(seconds=rng.randrange(60, 20000)))
        )
    history = [(alert_id, None, None, 7, *row) for alert_id, row in enumerate(history)]

    polled_at = wall("2025-03-30 06:59:30")
    feed = [
        (polled_at, "120", "2025-03-30T02:40:10.1234567Z", "2025-03-30T03:10:00"),
        (polled_at, "1200", "2025-03-30T03:10:59Z", "2025-03-30T03:20:00Z"),
        (polled_at, "777", "2025-03-30T05:00:00Z", "0001-01-01T00:00:00Z"),
        (
            polled_at + timedelta(hours=1),
            "777",
            "2025-03-30T05:00:30Z",
            "2025-03-30T05:30:00Z",
        ),
        (polled_at, "31", "2025-03-30T04:00:00", ""),
        (polled_at, "31", "2025-03-30T08:00:00", None),
        (polled_at, "564", "2025-03-29T10:00:50", "2025-03-29T10:00:10"),
        (polled_at, "1293", "2025-03-29T10:01:00", "2025-03-29T10:00:59"),
        (polled_at, "22", "2025-03-29T10:00:00", "pending"),
        (polled_at, "22", "2025-03-29T10:00:00", "0001-01-01"),
        (polled_at, "22", "2025-02-30T10:00:00", None),
        (polled_at, "22", "2025-03-29T24:00:00", None),
        (polled_at, "22", "2025-03-29 10:00:00", None),
        (polled_at, "22", "2025-03-29T10:00:00Z\n", None),
        (polled_at, "22", "2022-02-23T23:59:59", None),
        (polled_at, "888", "2025-03-29T10:00:00", None),
        (polled_at, "999", "n/a", None),
        (polled_at, None, None, None),
        (
            wall("2025-03-31 12:59:30"),
            "22",
            "2025-03-31T11:30:00",
            "2025-03-31T12:00:00",
        ),
    ]
    for _ in range(60):
        start = SPRING + timedelta(minutes=10 * rng.randrange(450))
        end = start + timedelta(minutes=10 * rng.randrange(9))
        feed.append(
            (
                end + timedelta(hours=1),
                rng.choice(["12", "121", "2200"]),
                start.isoformat(),
                end.isoformat(),
            )
        )
    return {
        "region_tree": with_row_numbers(tree),
        "alert_history": history + history[:3],
        "alert_feed": with_row_numbers(feed),
    }


def _generate_weather(rng: random.Random) -> dict[str, list]:
    history = []
    for address in ("Alpha,Land", " Beta , Land", "Gamma", "Nowhere,Land"):
        for time in (
            start + timedelta(hours=hour)
            for start in (AUTUMN, SPRING)
            for hour in range(80)
        ):
            values = {
                name: rng.randrange(-50, 400) / 10
                for name in ("temp", "humidity", "windspeed", "dew")
            }
            values |= {
                name: rng.choice([None, NAN, 3.5, 7.0])
                for name in ("visibility", "uvindex")
            }
            values["conditions"] = rng.choice(
                ["Clear", "CLEAR", "Snow, Rain", "Ice", "Overcast", "Fog", "Nice", None]
            )
            values["preciptype"] = rng.choice([None, "['rain']", "['rain', 'snow']"])
            is_missing = address == "Gamma" and (
                time.day == 26 and time.hour > 4 or time.hour == 4
            )
            history += (
                [] if is_missing else [make_weather_reading(address, time, **values)]
            )
    noon = AUTUMN + timedelta(hours=36)
    history += [
        make_weather_reading(
            "Alpha", noon, temp=-40.0, dew=None, conditions="Revised away"
        ),
        make_weather_reading("Alpha, Land", noon, temp=50.0, dew=None, conditions=""),
        make_weather_reading("Alpha", noon, temp=999.9),
        make_weather_reading("Alpha", noon, temp=NAN),
        make_weather_reading("Alpha", noon, temp=None),
        make_weather_reading("Alpha", wall("2025-03-30 03:30"), visibility=99.0),
        make_weather_reading("alpha", noon) | {"city_latitude": NAN},
        make_weather_reading("Alpha", noon) | {"hour_datetime": "25:00:00"},
        make_weather_reading("Alpha", noon) | {"day_datetime": "2025-02-30"},
        make_weather_reading("Alpha", noon) | {"day_datetime": "2024-10-2"},
        make_weather_reading("Alpha", noon) | {"day_datetime": None},
        make_weather_reading(",Land", noon),
        make_weather_reading(None, noon),
    ]
    full_day = [
        make_payload_hour(
            hour, temp=None if hour % 5 else hour, preciptype=["rain", "hail"]
        )
        for hour in range(24)
    ]
    sparse_day = [
        make_payload_hour(hour, dew=None, visibility=None) for hour in (0, 1, 20)
    ]
    edge_case_hours = [
        make_payload_hour(5),
        {"temp": 1.0},
        None,
        make_payload_hour(5, temp=77.0, preciptype=[]),
        make_payload_hour(24),
    ]
    day = wall("2025-03-31")
    pulls = [
        (
            day,
            "Alpha,Land",
            make_weather_payload({"2025-03-31": full_day, "2025-04-01": sparse_day}),
        ),
        (
            day - timedelta(days=1),
            "Alpha,Land",
            make_weather_payload({"2025-03-31": [make_payload_hour(1, temp=-9.0)]}),
        ),
        (
            day,
            "Beta,Land",
            make_weather_payload(
                {"soon": full_day, "2025-03-30": None, "2025-03-31": full_day}
            ),
        ),
        (day, "Beta,Land", make_weather_payload({"2025-03-31": edge_case_hours})),
        (day, "Beta ,Land", make_weather_payload({"2025-03-31": full_day})),
        (
            day,
            "Gamma,Land",
            make_weather_payload({"2025-03-31": full_day, "2025-04-01": full_day})[:-2],
        ),
        (
            day,
            "Gamma,Land",
            make_weather_payload({"2025-03-31": full_day}) + " and more",
        ),
        (day, "Gamma,Land", "Too many requests"),
        (day, "Gamma,Land", "{}"),
        (day, "Gamma,Land", ""),
        (day, "Gamma,Land", None),
    ]
    numbered_history = [
        row | {"line_no": line_no} for line_no, row in enumerate(history)
    ]
    return {
        "weather_history": numbered_history,
        "weather_pulls": with_row_numbers(pulls),
    }


def _generate_chat_messages(rng: random.Random) -> list[tuple]:
    noon = utc("2024-10-26 12:00")
    posts = [
        (noon, "УВАГА! Пуск https://maps.example/x?a=1 @some_one #ШАХЕД 12км"),
        (noon, "увага_всім\u00a0бп1ла ра\u0301кета вже"),
        (noon, ' he said, "a\\b"\r\nnext\rline 🙂 '),
        (noon, "x²y www. Ⅷабв " + "довге " * 90),
        (noon, ""),
        (noon, None),
        (None, "пуск без часу"),
        (utc("2024-10-27 00:30:00.123456"), "перша третя година міг"),
        (utc("2024-10-27 01:30"), "друга третя година кинджал"),
        (utc("2024-10-31 22:30"), "балістика вже листопад"),
    ]
    words = ["пуск", "шахед", "тихо", "небо", "місто", "курс", "на", "вже", "відбій"]
    for _ in range(200):
        start = rng.choice([utc("2024-10-26 06:00"), utc("2025-03-28")])
        posts.append(
            (
                start + timedelta(minutes=10 * rng.randrange(400)),
                " ".join(rng.choices(words, k=3)),
            )
        )
    delays = [timedelta(seconds=1)] * 5 + [timedelta(hours=2), timedelta(days=2)]
    rows = [
        (
            message_id,
            rng.choice(["radar", "radar", "news", ""]),
            posted_at,
            text,
            (posted_at or noon) + rng.choice(delays),
        )
        for message_id, (posted_at, text) in enumerate(posts)
    ]
    crossposted = [
        (1, "echo", posted_at, text, utc("2025-04-02"))
        for posted_at, text in posts[:30]
    ]
    return (
        rows
        + rows[5:15]
        + crossposted
        + [(2, "echo", noon, "дуже пізній пуск", utc("2025-04-03"))]
    )


def _generate_reports(rng: random.Random) -> list[tuple]:
    words = [
        "Troops",
        "troop",
        "the",
        "river",
        "bridges",
        "north",
        "x",
        "hold",
        "crossed",
        "ridge's",
        "7th",
    ]
    texts = [" ".join(rng.choices(words, k=rng.randrange(5, 40))) for _ in range(24)]
    texts += [
        texts[0],
        texts[0].upper(),
        texts[1] + "  ",
        "",
        "the 12",
        "long " * 400,
        None,
    ]
    dated_texts = [
        (f"2024-{rng.randrange(1, 5):02d}-{rng.randrange(1, 29):02d}", text)
        for text in texts
    ]
    dates = [
        "March 5, 2024",
        "March 05, 2024",
        "February 30, 2024",
        "2022-02-23",
        "2022-02-24",
        "2024-3-5",
        "",
        None,
    ]
    dated_texts += [(date, texts[2]) for date in dates]
    return with_row_numbers(
        [
            (date, "Title", f"https://site.example/{i % 30}", text)
            for i, (date, text) in enumerate(dated_texts)
        ]
    )


def _generate_snapshots(rng: random.Random) -> list[tuple]:
    def make_slots(scale: float) -> list[dict]:
        probabilities = [0.0, 0.15, 0.35, 0.5, 0.55, 0.75, 0.9, NAN]
        return [
            {
                "label": f"{hour:02d}:00",
                "probability": rng.choice(probabilities) * scale,
            }
            for hour in range(1, 24)
        ]

    edge_case_slots = [
        None,
        {"label": "05:00", "probability": None},
        {"label": "06:00", "probability": 1.0},
        {},
    ]
    runs = [
        "2025-03-30 01:05",
        "2025-03-30 01:45",
        "2025-03-30 05:05",
        "2025-03-30 06:05",
        "2025-03-31 01:05",
    ]
    rows = [
        (wall(run), region, make_slots(100 if run_index == 2 else 1) + edge_case_slots)
        for run_index, run in enumerate(runs)
        for region in ["Перша обл.", "Друга обл.", "Невідома обл.", "Тиха обл."][
            : 4 - run_index % 2
        ]
    ]
    return [*rows, (wall(runs[1]), "Місто", []), (wall(runs[2]), "Місто", None)]


def generate_edge_case_tables() -> dict[str, list]:
    rng = random.Random(7)
    return {
        "regions": [
            (12, "Перша обл.", "Alpha", False),
            (22, "Друга обл.", "Beta", False),
            (31, "Місто", "Alpha", False),
            (40, "Тиха обл.", "Gamma", True),
            (-5, "Безлюдна обл.", "Delta", False),
        ],
        "region_links": [
            (12, 22),
            (12, 22),
            (22, 12),
            (22, 31),
            (31, 31),
            (31, 99),
            (99, 40),
            (40, 12),
        ],
        "lexicon": [
            ("вже", "chat_stop", None),
            ("the", "report_stop", None),
            ("the", "lemma", "article"),
            ("troops", "lemma", "troop"),
            ("troop", "lemma", "unit"),
            ("crossed", "lemma", "the"),
            ("bridges", "lemma", None),
            ("north", "chat_stop", None),
        ],
        "chat_messages": _generate_chat_messages(rng),
        "report_articles": _generate_reports(rng),
        "forecast_snapshots": _generate_snapshots(rng),
        **_generate_alerts(rng),
        **_generate_weather(rng),
    }
