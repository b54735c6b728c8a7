"""Model people's yearly answers as one Markov chain per area."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    explode,
    get,
    lead,
    lit,
    map_from_arrays,
    posexplode,
    transform,
    try_divide,
    when,
    zip_with,
)

from screenreach.functions.rules import ANSWERS, answer
from screenreach.operators.horizon import year_literal
from screenreach.settings import RULES, Rules


def _with_next_answer(person_years: DataFrame, rules: Rules) -> DataFrame:
    """Add each person-year's answer, and the next year's if the person was called that year."""
    window = Window.partitionBy("id").orderBy("call_year")
    has_next_year = lead("call_year").over(window) - 1 == col("call_year")
    answers = person_years.withColumn("from_answer", answer(col("state"), rules))
    return answers.withColumn(
        "to_answer", when(has_next_year, lead("from_answer").over(window))
    )


def count_transitions(person_years: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Compute answer transition counts and probabilities, grouped by the earlier year's area."""
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("area", "from_answer")
    )
    return (
        _with_next_answer(person_years, rules)
        .dropna(subset="to_answer")
        .groupBy("area", "from_answer", "to_answer")
        .agg(F.count("*").alias("transitions"))
        .withColumn("probability", col("transitions") / outgoing_total)
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _transition_probabilities(counts: Column, source: Column) -> Column:
    """Normalise one transition matrix row. A state with no outgoing transitions is absorbing."""
    return transform(
        counts,
        lambda count, target: coalesce(
            try_divide(count, _array_sum(counts)), (target == source).cast("double")
        ),
    )


def _apply_transition_matrix(counts: Column, matrix: Column) -> Column:
    def sum_inflow(_count: Column, target: Column) -> Column:
        return _array_sum(
            zip_with(counts, matrix, lambda count, row: count * get(row, target))
        )

    return transform(counts, sum_inflow)


def forecast_answers(
    person_years: DataFrame, start_year: int | None, steps: int, rules: Rules = RULES
) -> DataFrame:
    """Forecast the expected number of people per area, answer and year after ``start_year``.

    One aggregation reduces each area to its initial counts and a 5x5 transition matrix. The chain
    is then iterated within that row, so additional years need no extra scan or shuffle.
    """
    is_start_year = col("call_year") == year_literal(start_year)
    sources = [col("from_answer") == name for name in ANSWERS]
    targets = [col("to_answer") == name for name in ANSWERS]
    initial_counts = array(
        *[count_if(is_start_year & source).cast("double") for source in sources]
    )
    transition_counts = array(
        *[array(*[count_if(a & b) for b in targets]) for a in sources]
    )
    chains = (
        _with_next_answer(person_years, rules)
        .groupBy("area")
        .agg(initial_counts.alias("start"), transition_counts.alias("moves"))
        .filter(array_max("start") > 0)
        .withColumn("matrix", transform("moves", _transition_probabilities))
    )

    def append_next_year(acc: Column, _step: Column) -> Column:
        return concat(
            acc, array(_apply_transition_matrix(element_at(acc, -1), col("matrix")))
        )

    initial_value = array("start").cast("array<array<double>>")
    forecast = aggregate(array_repeat(lit(0), steps), initial_value, append_next_year)
    return (
        chains.select("area", posexplode(forecast).alias("years_ahead", "people"))
        .filter(col("years_ahead") > 0)
        .select(
            "area",
            "years_ahead",
            explode(map_from_arrays(lit(list(ANSWERS)), "people")).alias(
                "answer", "expected_people"
            ),
        )
    )
