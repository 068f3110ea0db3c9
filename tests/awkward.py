"""Generate test data with low-cardinality keys and many malformed values, so ties and edge cases occur often.

All content is synthetic, including the corrupted JSON and HTML.
"""

import json
from datetime import timedelta
from random import Random

from playshelf.sources.schemas import RECORD_FIELDS
from tests.support import at, to_epoch_seconds

APP_IDS = [7] * 6 + list(range(1, 19)) + [-3, 0, 9_999_999_999]
ACCOUNT_IDS = [1] * 8 + list(range(2, 24)) + [-5]
INVALID_INTEGERS = [
    None,
    "",
    " ",
    "n/a",
    "1,204",
    "1.5",
    "12345678901",
    "7\n",
    "\t7",
    "+-7",
    "٧",
]
CURRENCIES = ["USD", "USD", "EUR", "JPY", "usd", "PEN", "-", ""]
TIMESTAMPS = [
    at(timestamp)
    for timestamp in (
        "2025-03-03 00:00",
        "2025-03-10 00:00",
        "2025-03-31 23:59:59.999999",
        "2025-05-01 00:00",
        "2025-05-01 02:30:00.000001",
        "2025-05-08 02:30",
        "2025-05-31 23:59:59",
        "2025-06-01 00:00",
        "2025-06-20 01:00",
    )
]
PLAY_TIMES = [
    0,
    0,
    -1,
    -9_999_999_999,
    1,
    9_999_999_999,
    to_epoch_seconds("2024-06-30 23:59:59"),
    to_epoch_seconds("2024-07-01 00:00"),
]
HTML_SAMPLES = [
    None,
    "",
    "<p></p>",
    "a &amp;amp; b &lt;b&gt;&nbsp; c&#39;s &#x2122; R&D &nosuch; 1 < 2 <3 😀",
    "<SCRIPT type=x>if (a<b) {}</Script>seen<!-- <p> -->\t<style>p {}</style>too<unclosed",
    "<ul><li><strong>OS *:</strong> Panes 11, 64 bit<br></li><li>Main Memory : 8 GB RAM</li><LI>Storage: 51200MB</ul>",
    "Memory: plenty<br/>Shared Memory: 128 MB<p class=a>Graphics:<pre>x</pre> Storage: 2 disks, 50.5 gb",
    "memory: 1 GB<br>Processor: a&reg;\r\n b Memory: 1.5.25 GB<br >Storage:",
    "Memory: 512 MB<br>Storage: 3 GB",
    "Memory: 8193 MB",
    "Memory: 16 GB<br>Storage: 1 GB",
]
RELEASE_DATES = [
    None,
    "7 Mar, 2019",
    "Mar 07, 2019",
    "29 Feb, 2020",
    "29 Feb, 2019",
    "7 MAR, 2019",
    "Q3 2025",
    "May 1, 2021 ",
]
LANGUAGES = [
    None,
    "",
    "A, B<strong>*</strong>,, A*, b <br><strong>*</strong>full audio, C",
    " Ñ ,*, Ñ",
]
MALFORMED_JSON = [
    "",
    "null",
    "[]",
    "{}",
    "7",
    '"text"',
    "<html>down</html>",
    "[{'appid': 7}]",
    '[{"appid": 7}] and more',
]


class EdgeCaseGenerator(Random):
    def number(self, values) -> str | None:
        """Return a random value as a string, occasionally padded, signed or replaced with an invalid integer."""
        value = self.choice(values)
        return self.choices(
            [str(value), f" {value}  ", f"{value:+03d}", self.choice(INVALID_INTEGERS)],
            [16, 1, 1, 2],
        )[0]

    def some(self, factory, max_items=4) -> list | None:
        return (
            None
            if self.random() < 0.1
            else [factory() for _ in range(self.randint(0, max_items))]
        )

    def perhaps(self, value):
        return value if self.random() < 0.85 else None

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def arrival(self, first_day: str):
        return at(first_day) + timedelta(
            hours=6 * self.randrange(8), microseconds=self.choice([0, 0, 1])
        )

    def json_text(self, value) -> str:
        text = json.dumps(
            value, indent=self.choice([None, 2]), ensure_ascii=self.random() < 0.5
        )
        return self.choices(
            [text, text[: len(text) // 2], text[:-1], self.choice(MALFORMED_JSON)],
            [15, 1, 1, 3],
        )[0]

    def playtime_row(self) -> dict:
        base_epoch = int(self.choice(TIMESTAMPS).timestamp())
        jittered_epoch = (
            base_epoch
            + self.choice([-7, -1, 0, 1, 2, 7, 11]) * 86400
            + self.randint(-1, 1)
        )
        return {
            name: self.number([0, -1, 1, 30, 30, 60, 90, 1000, 9_999_999_999])
            for name in RECORD_FIELDS
        } | {
            "account_id": self.choice(ACCOUNT_IDS),
            "appid": self.number(APP_IDS),
            "rtime_last_played": self.number([jittered_epoch] * 30 + PLAY_TIMES),
            "ingested_at": self.choice(TIMESTAMPS),
        }

    def label(self) -> dict | None:
        description = self.choice(
            [
                None,
                "",
                "Rally",
                "Rally ",
                "rally",
                "Build, Trade {&} Rule",
                "Ралли",
                "😀",
                "ﬁ",
            ]
        )
        return self.perhaps(
            {"id": self.number([1, 2, 3, 4]), "description": description}
        )

    def price(self) -> dict:
        formatted_prices = [
            None,
            "",
            "Free",
            "R$ 2.450,50",
            "¥ 3,120",
            "S/.45.00",
            "S/.45",
            "9,99€",
            "Rp 99 999",
            "1.5",
            "4 ,50 kr",
        ]
        currency = self.perhaps(self.choice(CURRENCIES))
        price_cents = self.number([0, 1, 150, 450, 999, 4500, 245050, -100])
        return {
            "currency": currency,
            "initial": price_cents and price_cents.replace("1", "3"),
            "final": price_cents,
            "final_formatted": self.choice(formatted_prices),
            "discount_percent": self.number([0, 0, -5, 10, 75]),
        }

    def package_group(self) -> dict | None:
        def make_offer() -> dict | None:
            return self.perhaps(
                {
                    "packageid": self.number(range(6)),
                    "price_in_cents_with_discount": self.number([0, 999]),
                }
            )

        return self.perhaps(
            {"name": self.perhaps("default"), "subs": self.some(make_offer)}
        )

    def rating(self) -> dict | None:
        descriptors = self.choice([None, "", " a \r\n\r\nb\na"])
        rating = self.choice([None, "", " ", " M ", "12"])
        return self.perhaps(
            {
                "rating": rating,
                "required_age": self.number([0, 12, 18]),
                "descriptors": descriptors,
            }
        )

    def page(self) -> dict:
        def make_requirements() -> dict:
            return {
                "minimum": self.choice(HTML_SAMPLES),
                "recommended": self.choice(HTML_SAMPLES),
            }

        return {
            "store_appid": self.number([*APP_IDS[:-5], *range(30, 60)]),
            "name": self.choice([None, "Plain", ' "Quoted" \\ é😀 ']),
            "type": self.choice(["game", "game", "game", "dlc", "Game", None]),
            "is_free": self.choice(
                ["false", "false", "FALSE", "True", "yes", " true", None]
            ),
            "required_age": self.number([0, 0, 16]),
            "detailed_description": self.choice(HTML_SAMPLES),
            "about_the_game": self.choice(HTML_SAMPLES),
            "supported_languages": self.choice(LANGUAGES),
            "pc_requirements": self.perhaps(make_requirements()),
            "mac_requirements": self.perhaps(self.json_text(make_requirements())),
            "linux_requirements": "[]",
            "platforms": self.perhaps(
                {"windows": "true", "mac": self.choice(["TRUE", "false", "no"])}
            ),
            "price_overview": self.perhaps(self.price()),
            "genres": self.some(self.label),
            "categories": self.some(self.label),
            "publishers": self.some(
                lambda: self.choice(
                    [None, "", " ", "Mahi, Inc.", " Mahi, Inc. ", "mahi"]
                ),
                2,
            ),
            "dlc": self.some(lambda: self.number([*APP_IDS, *range(30, 90)]), 2),
            "demos": self.some(
                lambda: self.perhaps({"appid": self.number(range(200))}), 1
            ),
            "packages": self.some(lambda: self.number(range(60)), 1),
            "package_groups": self.some(self.package_group, 2),
            "ratings": self.perhaps(
                {board: self.rating() for board in ("crl", "csrr", "pegi", "usk")}
            ),
            "release_date": self.perhaps({"date": self.choice(RELEASE_DATES)}),
        }

    def record(self) -> object:
        if self.random() < 0.06:
            return self.choice([None, 7, '{"appid": 7}', [{"appid": 7}], {}])
        fields = {
            "appid": self.choice([*APP_IDS[:10], "7", " 7", "n/a", None, 31]),
            "playtime_forever": self.choice([0, 30, 45, "90", 2000, 1.5, None]),
            "rtime_last_played": self.choice(
                [0, 0, "0", 1, None, to_epoch_seconds("2025-06-18 10:00")]
            ),
            self.choice(
                ["cloud", "Cloud", "APPID", "account_id", "a.b c", "never"]
            ): self.choice([1, "", True, None]),
        }
        return {name: value for name, value in fields.items() if self.random() < 0.9}

    def records(self) -> list:
        return [self.record() for _ in range(self.randint(0, 7))]

    def document(self) -> dict:
        mixed_type_fields = {
            "required_age": self.choice([0, "18"]),
            "pc_requirements": self.choice([[], {"minimum": "OS: any"}]),
            "mac_requirements": self.choice([[], {"minimum": "OS: any"}]),
            "unheard_of": [[{"deep": 1.5}], None],
        }
        documents = [
            {"success": True, "data": self.page() | mixed_type_fields},
            {"success": False},
            {"data": []},
        ]
        return self.choices(documents, [8, 2, 1])[0]

    def snapshot_file(self) -> dict:
        day = self.choice(
            [f"2025-06-{day_of_month}" for day_of_month in range(19, 26)]
            + ["2025-02-30", "latest"]
        )
        records = self.records()
        return {
            "account_id": self.choice(ACCOUNT_IDS[:16]),
            "file_name": f"{day}_03-0{self.randrange(3)}-00"
            + self.choice([".json"] * 8 + [".json.tmp", ".JSON"]),
            "modified_at": self.arrival("2025-06-19 00:00"),
            "content": self.json_text(
                records if self.random() < 0.85 else dict(enumerate(records))
            ),
        }

    def detail_file(self) -> dict:
        return {
            "file_name": str(self.choice(APP_IDS))
            + self.choice([".json"] * 8 + [".json.tmp"]),
            "modified_at": self.arrival("2025-06-19 00:00"),
            "content": self.json_text(self.document()),
        }

    def reply(self, reply_id: int, body: object) -> dict:
        fetched_at = self.arrival("2025-06-26 00:00")
        return {
            "reply_id": reply_id,
            "fetched_at": fetched_at,
            "body": self.perhaps(self.json_text(body)),
        }

    def library_reply(self, reply_id: int) -> dict:
        games = self.choices(
            [self.records(), '[{"appid": 7}]', {"0": {"appid": 7}}], [12, 1, 1]
        )[0]
        return self.reply(reply_id, {"response": {"games": games}}) | {
            "account_id": self.choice([*ACCOUNT_IDS[:12], 99])
        }

    def detail_reply(self, reply_id: int) -> dict:
        appid = str(self.choice(APP_IDS))
        document = self.document()
        envelopes = [
            {appid: document},
            {"other": document},
            {appid: document, "more": {}},
            {appid: json.dumps(document)},
        ]
        return self.reply(reply_id, self.choices(envelopes, [8, 1, 1, 1])[0]) | {
            "appid": appid
        }

    def quote(self, quote_id: int) -> dict:
        currency = self.choice(["USD", "EUR", "JPY", "NOK", "-"])
        bid = self.choice(
            ["5.43", "0.5", "0.000335", "6.3", 1.25, "", "0", "-1", "soon", None]
        )
        return {
            "quote_id": quote_id,
            "currency": currency,
            "fetched_at": self.choice(TIMESTAMPS[1:]),
            "http_status": self.choice([200, 200, 200, 500, None]),
            "body": self.perhaps(
                self.json_text(
                    {self.choice([currency] * 5 + ["USD"]) + "BRL": {"bid": bid}}
                )
            ),
        }


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table. Only the tables' key and nullability constraints are guaranteed."""
    generator = EdgeCaseGenerator(seed)
    versions = [
        {
            "version_id": n,
            "ingested_at": generator.choice(TIMESTAMPS),
            "success": generator.perhaps("true"),
            "data": generator.perhaps(generator.page()),
        }
        for n in range(300)
    ]
    snapshots = {
        (row["account_id"], row["file_name"]): row
        for row in (generator.snapshot_file() for _ in range(120))
    }
    writes = {
        (row["file_name"], row["modified_at"]): row
        for row in (generator.detail_file() for _ in range(80))
    }
    return {
        "bronze_playtime": generator.with_repeats(
            [generator.playtime_row() for _ in range(900)]
        ),
        "bronze_details": generator.with_repeats(versions),
        "snapshot_files": generator.with_repeats(list(snapshots.values())),
        "detail_files": generator.with_repeats(list(writes.values())),
        "library_replies": [generator.library_reply(n) for n in range(100)],
        "detail_replies": [generator.detail_reply(n) for n in range(70)],
        "rate_quotes": [generator.quote(n) for n in range(120)],
    }
