"""Unit tests for column expressions. The malformed inputs are synthetic."""

import html
import json
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from html.entities import html5
from random import Random

from pyspark.sql import functions as F

from playshelf.functions import json_text, lists, markup, money, scalars, times
from playshelf.plans.store import hardware
from playshelf.sources.schemas import HARDWARE_SCORES
from tests.support import at, rows


def assert_cases(spark, function, cases: dict, schema="string"):
    """Assert that the column function maps each key of ``cases`` to its expected value."""
    input_df = spark.createDataFrame([(value,) for value in cases], f"value {schema}")
    assert (
        dict(
            zip(cases, (row[0] for row in input_df.select(function("value")).collect()))
        )
        == cases
    )


def test_integer_accepts_up_to_ten_ascii_digits(spark):
    valid = {
        "7": 7,
        " 007 ": 7,
        "+5": 5,
        "-1": -1,
        "9999999999": 9_999_999_999,
        "-9999999999": -9_999_999_999,
    }
    invalid = [
        None,
        "",
        "-",
        "n/a",
        "1,204",
        "1.0",
        "1e3",
        "12345678901",
        "00000000007",
        "7\n",
        "\t7",
        "- 7",
        "٧",
    ]
    assert_cases(spark, scalars.integer, valid | dict.fromkeys(invalid))


def test_pair_sort_key_matches_tuple_ordering(spark):
    max_value = 10**11 - 1
    pairs = [
        (first, second)
        for first in (-max_value, -1, 0, 1, max_value)
        for second in (0, 1, max_value)
    ]
    sorted_df = spark.createDataFrame(pairs[::-1], "first long, second long").sort(
        scalars.pair_sort_key("first", "second")
    )
    assert sorted_df.collect() == pairs


def test_latest_value_selects_max_pair_across_value_range(spark):
    rng = Random(7)
    timestamps = [None, -9_999_999_999, -1, 0, 5, 9_999_999_999]
    values = [None, 0, 1, 2**29 - 1, 2**29, 10**11 - 1]
    groups = [
        [(rng.choice(timestamps), rng.choice(values)) for _ in range(1 + n % 4)]
        for n in range(300)
    ]
    data = [(key, *pair) for key, pairs in enumerate(groups) for pair in pairs]
    df = spark.createDataFrame(data, "key int, moment long, value long")
    actual = dict(
        df.groupBy("key").agg(scalars.latest_value("moment", "value")).collect()
    )
    max_pairs = [
        max((pair for pair in pairs if None not in pair), default=(None, None))
        for pairs in groups
    ]
    assert actual == {key: value for key, (_, value) in enumerate(max_pairs)}


def test_boolean_accepts_only_true_and_false(spark):
    assert_cases(
        spark,
        scalars.boolean,
        {
            "TRUE": True,
            "False": False,
            " true": None,
            "yes": None,
            "1": None,
            None: None,
        },
    )


def test_megabytes_parses_first_size(spark):
    assert_cases(
        spark,
        scalars.megabytes,
        {
            "8 GB RAM": 8192,
            "2 x 1.5gb or 4 GB": 1536,
            "512MB": 512,
            "plenty": None,
            "": None,
        },
    )


def test_percent_rounds_half_up(spark):
    cases = {
        (1, 800): 0.13,
        (1, 3): 33.33,
        (2, 3): 66.67,
        (201, 20_000): 1.01,
        (5, 5): 100,
        (1, 0): None,
    }
    assert_cases(
        spark,
        lambda pair: scalars.percent(f"{pair}.part", f"{pair}.whole"),
        cases,
        "struct<part: long, whole: long>",
    )


def test_minutes_to_hours_matches_decimal_arithmetic(spark):
    minutes = [*range(-130, 130), 9_999_999_999]
    cases = {
        value: float((Decimal(value) / 60).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for value in minutes
    }
    assert_cases(spark, times.minutes_to_hours, cases, "bigint")


def test_dates_and_run_stamps_use_utc(spark):
    assert_cases(
        spark,
        times.utc_date,
        {
            at("2025-06-26 00:00"): date(2025, 6, 26),
            at("1969-12-31 23:59:59.5"): date(1969, 12, 31),
        },
        "timestamp",
    )
    # The second timestamp falls in a DST gap in the session time zone.
    cases = {
        at("2025-06-26 00:04:05.999"): "2025-06-26_00-04-05",
        at("2018-11-04 00:30"): "2018-11-04_00-30-00",
    }
    assert_cases(spark, times.run_stamp, cases, "timestamp")


def test_store_date_parses_valid_dates_in_two_formats(spark):
    valid = {"7 Mar, 2019": date(2019, 3, 7), "Feb 29, 2020": date(2020, 2, 29)}
    invalid = [
        "29 Feb, 2019",
        "0 Mar, 2019",
        "7 mar, 2019",
        "7 March, 2019",
        "7 Mar 2019",
        " 7 Mar, 2019",
        "2019",
        None,
    ]
    assert_cases(spark, times.store_date, valid | dict.fromkeys(invalid))


def test_displayed_amount_detects_decimal_separator(spark):
    cases = {
        "A$ 89.95": 89.95,
        "R$ 1.299,00": 1299,
        "58,99€": 58.99,
        "¥ 9,240": 9240,
        "Rp 569 000": 569_000,
        "S/.45.00": 45,
        "S/.45": 45,
        "Free": None,
        None: None,
    }
    assert_cases(spark, money.displayed_amount, cases)


def test_convert_price_avoids_floating_point_errors(spark):
    cases = {
        (0.35, "6.3"): Decimal("2.21"),
        (2.01, "0.5"): Decimal("1.01"),
        (-2.01, "0.5"): Decimal("-1.01"),
    }
    assert_cases(
        spark,
        lambda pair: money.convert_price(f"{pair}.price", f"{pair}.rate"),
        cases,
        "struct<price: double, rate: string>",
    )


def test_languages_removes_markers_footnote_and_duplicates(spark):
    languages_html = "Avalese<strong>*</strong>, Dulmic,, Avalese<br><strong>*</strong>with audio, too"
    assert_cases(
        spark,
        lists.languages,
        {languages_html: ["Avalese", "Dulmic", ""], "": [""], None: None},
    )


def test_visible_text(spark):
    cases = {
        "<p>One</p><P>two&nbsp; three</P>\r\n": "One two three",
        "a<!-- <b> -->b<SCRIPT>1 > 0</script >c<style media=x>p {}</style>d": "a b c d",
        "<scripture>stays</scripture>": "stays",
        "1 < 2, <3 and <open": "1 < 2, <3 and <open",
        "&lt;b&gt; &amp;amp;": "<b> &amp;",
        "wide\u2003space": "wide\u2003space",
        "<br/>": "",
        "word " * 30_000 + "<i>end</i>": "word " * 30_000 + "end",
        None: None,
    }
    assert_cases(spark, markup.visible_text, cases)


def test_decode_entities_matches_standard_library(spark):
    code_points = [
        0,
        9,
        13,
        39,
        *range(128, 161),
        0x2122,
        0xD800,
        0xFEFF,
        0x1F600,
        0x110000,
        10**30,
    ]
    texts = [
        " ".join(f"&{name}" for name in html5),
        " ".join(
            f"&#{code}; &#x{code:x}; &#X000{code:X}z &#00{code}" for code in code_points
        ),
        "& && &; &# &#; &#x; &ampere &notit; &nosuch; a&b &amp;lt; &",
    ]
    assert_cases(
        spark, markup.decode_entities, {text: html.unescape(text) for text in texts}
    )


def test_extract_labelled_value_stops_at_line_break(spark):
    cases = {
        "<li><b>OS *:</b> Panes 11, 64 bit<br></li><li>Memory: 1 GB</li>": "Panes 11, 64 bit",
        "Tested OS : first<p>OS: second": "first",
        "OS:<br>next line": "",
        "os: lower case": "",
    }
    assert_cases(
        spark,
        lambda text: markup.extract_labelled_value(markup.html_to_lines(text), "OS"),
        cases,
    )


def test_json_records_preserve_positions_and_parse_values_as_strings(spark):
    cases = {
        '[{"a": 1, "b": "2", "c": null, "d": true, "e": 10.0}]': [
            {"a": "1", "b": "2", "c": None, "d": "true", "e": "10.0"}
        ],
        '[7, {"a": 1}, "{\\"a\\": 2}", null, [{"a": 3}]]': [
            None,
            {"a": "1"},
            None,
            None,
            None,
        ],
        "[]": [],
        '{"0": {"a": 1}}': None,
    }
    assert_cases(spark, json_text.array_records, cases)
    assert_cases(
        spark,
        json_text.array_or_object_records,
        {'{"0": {"a": 1}, "n": 1}': [{"a": "1"}, None], "7": None},
    )


def test_numeric_literals_are_preserved_regardless_of_surrounding_json(spark):
    numbers = ["10.0", "1.50", "1e3", "-0", "1E+2", "7", "9" * 45]
    record = (
        "{"
        + ", ".join(f'"{number}": {number}' for number in numbers)
        + ', "text": "a \\" 1.50, b"}'
    )
    expected = {number: number for number in numbers} | {"text": 'a " 1.50, b'}
    cases = {
        f"[{record}]": [expected],
        f"[{record}, 2.0]": [expected, None],
        f'{{"a": {record}}}': [expected],
    }
    assert_cases(spark, json_text.array_or_object_records, cases | {"{1.5: {}}": None})
    assert_cases(
        spark,
        lambda text: json_text.extract_json(text, json_text.sole_member),
        {'{"a": [1.50, "1.0"]}': '[1.50,"1.0"]'},
    )


def test_json_validation_matches_standard_library(spark):
    def is_valid_json(text: str) -> bool:
        try:
            json.loads(text, parse_constant=int)
        except ValueError:
            return False
        return True

    valid_json = (
        '[{"appid": 70, "name": "a\\"b", "more": {"x": [1.5, null]}}, {"on": true}]'
    )
    rng = Random(3)
    texts = {
        valid_json,
        "[NaN]",
        "[{'a': 1}]",
        "[1] 2",
        "[1], [2]",
        "[1]]",
        "[], null]",
        "[], []]",
        "[], [{}]]",
    }
    texts |= {valid_json[:end] for end in range(len(valid_json))}
    for _ in range(3000):
        position = rng.randrange(1, len(valid_json) + 1)
        texts.add(
            valid_json[:position]
            + rng.choice(["", *"[]{},:\"'\\0x-.\n"])
            + valid_json[position + rng.randrange(2) :]
        )
    cases = {text: is_valid_json(text) for text in texts}
    assert_cases(spark, lambda text: json_text.parse(text).isNotNull(), cases)
    assert_cases(spark, lambda text: json_text.array_records(text).isNotNull(), cases)


def test_is_true_at_matches_only_json_boolean_true(spark):
    cases = {
        '{"ok": true}': True,
        '{"ok": "true"}': False,
        '{"ok": 1}': False,
        "{}": False,
        '{"ok": 0, "ok": true}': True,
    }
    assert_cases(
        spark, lambda text: json_text.is_true_at(json_text.parse(text), "ok"), cases
    )


def test_cpu_is_compared_only_within_same_family(spark):
    cases = {
        "Quorix® Q7-500": True,
        "Quorix® Q6-400 (4 cores) 3.9 GHz": True,
        "Quorix® Q10-500": False,
        "Quorix® Q6-900": None,
        "Quorix® Q10-100": None,
        "Quorix Q9-600, Halden™ H4 or faster": True,
        "Quorix Q9-600 / Halden H6": False,
        "Other Z1": None,
        "any 64-bit processor": None,
        "": None,
        None: None,
    }
    assert_cases(
        spark,
        lambda text: hardware.meets_requirement("Quorix Q7-500 or Halden H5", text),
        cases,
    )


def test_gpu_must_meet_model_and_memory_requirements(spark):
    cases = {
        "Lumora LX 700, 8 GB": True,
        "LX 700": True,
        "Lumora LX 700, 9 GB": False,
        "Lumora LX 1030": False,
        "Lumora MX 1": None,
    }
    assert_cases(
        spark,
        lambda text: hardware.meets_gpu_requirement("Lumora LX 750, 8 GB", F.col(text)),
        cases,
    )


def test_extracts_components_when_labels_are_translated_or_missing(spark):
    requirements = [
        "<li>Processor: Other Z1</li><li>Graphics: Lumora LX 700, 4 GB</li>",
        "<li>Процессор: Quorix® Q9-700, Halden™ H4 or faster</li><li>Видео: Lumora LX 450, 4 GB</li>",
        "<b>Minimum: </b>Panes 8, Quorix® Q6-100, 4 GB RAM, Lumora LX 680, 9 GB, 31 GB on disk",
        "Panes 8, Quorix® Q6-100, Lumora LX 680, 31 GB on disk",
        None,
    ]
    documents_df = spark.createDataFrame(
        [
            (appid, (requirement, None))
            for appid, requirement in enumerate(requirements)
        ],
        "appid long, pc_requirements struct<minimum: string, recommended: string>",
    )
    empty_benchmarks_df = spark.createDataFrame([], HARDWARE_SCORES)
    fit_df = hardware.check_hardware_fit(
        documents_df, empty_benchmarks_df, "Quorix Q7-500", "Lumora LX 750, 8 GB"
    )
    fit_df = fit_df.filter("tier = 'minimum'")
    assert rows(fit_df.select("appid", "processor", "graphics", "fit")) == [
        (0, "Other Z1", "Lumora LX 700, 4 GB", "unknown"),
        (1, "Quorix® Q9-700", "Lumora LX 450, 4 GB", "too_heavy"),
        (2, "Quorix® Q6-100", "Lumora LX 680, 9 GB", "too_heavy"),
        (3, "Quorix® Q6-100", "Lumora LX 680", "fits"),
        (4, None, None, "unknown"),
    ]


def test_benchmark_scores_compare_across_vendors_and_override_model_numbers(spark):
    benchmarks = [
        (1, "cpu", " QUORIX  q7 500", 50),
        (2, "cpu", "Quorix™ Q6-100", 60),
        (3, "cpu", "Other Z1", 10),
    ]
    benchmarks += [
        (4, "gpu", "Other Z2", 10),
        (5, "cpu", "Quorix Q8", 1),
        (6, "cpu", "Quorix Q8-100", 0),
    ]
    processors = [
        "Quorix® Q6-100",
        "Quorix Q6-100 or Other Z1",
        "Quorix Q8-100",
        "Quorix Q8-900",
        "Other Z2",
        "",
    ]
    documents_df = spark.createDataFrame(
        [
            (appid, (f"Processor: {processor}", None))
            for appid, processor in enumerate(processors)
        ],
        "appid long, pc_requirements struct<minimum: string, recommended: string>",
    )
    fit_df = hardware.check_hardware_fit(
        documents_df,
        spark.createDataFrame(benchmarks, HARDWARE_SCORES),
        "Quorix Q7-500",
        "",
    )
    assert rows(
        fit_df.filter("tier = 'minimum'").select(
            "appid", "processor_fit", "processor_reason"
        )
    ) == [
        (0, "too_heavy", "scores"),
        (1, "fits", "scores"),
        (2, "unknown", "not_comparable"),
        (3, "too_heavy", "model_numbers"),
        (4, "unknown", "not_comparable"),
        (5, "unknown", "not_stated"),
    ]
