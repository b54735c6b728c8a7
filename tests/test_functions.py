"""Table-driven tests for field parsers and business rules. The malformed values are synthetic."""

import pytest
from pyspark.sql.functions import col, explode, lit

from screenreach.functions import fields, rules, text
from screenreach.settings import Rules
from tests.support import configured

TEXT_CASES = {
    text.present: {
        None: None,
        "": None,
        "NA": None,
        "NaN": None,
        " ": " ",
        "na": "na",
        "0": "0",
    },
    text.integer: {
        "3": 3,
        "3.0": 3,
        " 3 ": 3,
        "3.7": 3,
        "-3.7": -3,
        "3.": 3,
        "+.5": 0,
        "1e2": 100,
        "2147483647.9": 2147483647,
        "-2147483648": -2147483648,
        "2147483648": None,
        "1.10E+11": None,
        "1e999": None,
        "3d": None,
        "0x1p3": None,
        "３": None,
        "3\n": None,
        "\t3": None,
        "Infinity": None,
        None: None,
    },
    fields.district: {
        "台南市東區": "東區",
        "700臺南市東區大學路": "東區",
        "臺南市東區文化社區5號": "東區文化社區",
        "臺南市東區\n文化社區": "東區",
        "臺南市\n臺南市北區": "北區",
        "臺南市區": None,
        "高雄市左營區": None,
        "東區": None,
        None: None,
    },
    fields.leading_year: {
        "1100315": 110,
        "110/03/15": 110,
        "0990315": 99,
        "990315": 990,
        "--": None,
    },
    fields.date_number: {
        "110/03/15": 1100315,
        "099-03-15": 990315,
        "1100315.0": 1100315,
        None: -1,
    },
    fields.call_year: {
        "111/06/15": 111,
        "111": 111,
        "11103": 11103,
        "2022-06-15": 202,
        "1.10E+11": None,
        "099/09/03": None,
        None: None,
    },
    fields.logged_year: {"11103": 111, "2022-06-15": 202, "099/09/03": None},
    fields.call_item: {
        "3": 3,
        "1,3": 3,
        "4,3": 3,
        "13": 3,
        "2,4": 4,
        "1,2": None,
        None: None,
    },
    fields.call_state: {
        "3": 3,
        "2.7": 2,
        "99": 99,
        None: -1,
        "NA": -1,
        "x": None,
        " ": None,
    },
}

NUMBER_CASES = {
    rules.regularity_threshold: {
        -2: -2,
        -1: -1,
        0: -1,
        1: 0,
        2: 0,
        4: 1,
        5: 2,
        6: 2,
        None: None,
    },
    rules.label: {
        2: 1,
        3: 1,
        8: 1,
        9: 1,
        11: 1,
        4: 0,
        6: 0,
        7: 0,
        5: None,
        -1: None,
        None: None,
    },
    rules.block_reason: {
        1: "unreachable",
        12: "unreachable",
        5: "refused",
        7: None,
        None: None,
    },
    rules.answer: {
        11: "receptive",
        6: "unreceptive",
        5: "refused",
        10: "unreachable",
        0: "unknown",
    },
}


def evaluate(spark, function, values, value_type):
    df = spark.range(1).select(explode(lit(list(values)).cast(f"array<{value_type}>")))
    return dict(df.select("col", function(col("col"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", TEXT_CASES)
def test_parses_text_as_documented(spark, function, ansi):
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            evaluate(spark, function, TEXT_CASES[function], "string")
            == TEXT_CASES[function]
        )


@pytest.mark.parametrize("function", NUMBER_CASES)
def test_maps_codes_as_documented(spark, function):
    assert (
        evaluate(spark, function, NUMBER_CASES[function], "int")
        == NUMBER_CASES[function]
    )


def test_high_potential_threshold_is_exclusive(spark):
    routes = evaluate(
        spark,
        lambda prob: rules.derive_route(lit("scored"), prob),
        [0.41, 0.42],
        "double",
    )
    assert routes == {0.41: "low_potential", 0.42: "high_potential"}


def test_custom_rules_override_district_pattern_and_item_codes(spark):
    custom_rules = Rules(district_pattern="高雄市(.+區)", repeat_item=1, first_item=2)
    districts = evaluate(
        spark, lambda x: fields.district(x, custom_rules), ["高雄市左營區"], "string"
    )
    items = evaluate(
        spark, lambda x: fields.call_item(x, custom_rules), ["2,1", "2", "3"], "string"
    )
    assert districts == {"高雄市左營區": "左營區"}
    assert items == {"2,1": 1, "2": 2, "3": None}
