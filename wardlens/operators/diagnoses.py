"""Associations among diagnoses, and between diagnoses and the outcome."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.codes import in_any_group, quoted
from wardlens.functions.columns import named_exprs
from wardlens.operators.joins import Lookup
from wardlens.rules import StudyRules
from wardlens.runtime import materialize


def count_comorbidity_pairs(diagnoses: DataFrame, rules: StudyRules) -> DataFrame:
    """Return the patient count, outcome count and lift for each pair of co-occurring diagnosis groups.

    Patients are first counted per distinct set of groups. Pairs are generated from those sets, whose number and size
    depend on the rules rather than the patient count. The outcome code is excluded from the pairs.
    """
    is_outcome = f"code = {quoted(rules.outcome_code)}"
    profiles = materialize(
        diagnoses.groupBy("patient_id")
        .agg(
            *named_exprs(
                held=f"sort_array(collect_set(IF({is_outcome}, NULL, concept)))",
                coded=f"bool_or({is_outcome})",
            )
        )
        .groupBy("held")
        .agg(*named_exprs(patients="count(*)", positives="count_if(coded)"))
    )
    group_names = sorted({quoted(group.name) for group in rules.diagnosis_groups})
    total_patients, *group_counts = profiles.selectExpr(
        "sum(patients)",
        *(
            f"sum(patients) FILTER (WHERE array_contains(held, {name}))"
            for name in group_names
        ),
    ).first()
    count_map = f"map({', '.join(f'{name}, {count or 0}D' for name, count in zip(group_names, group_counts))})"
    return (
        profiles.selectExpr("*", "explode(held) AS group_a")
        .selectExpr("*", "explode(filter(held, name -> name > group_a)) AS group_b")
        .groupBy("group_a", "group_b")
        .agg(*named_exprs(patients="sum(patients)", positives="sum(positives)"))
        .selectExpr(
            "*",
            f"patients * {total_patients or 0}D / ({count_map}[group_a] * {count_map}[group_b]) AS lift",
        )
    )


def screen_unmapped_codes(
    diagnoses: DataFrame, labels: DataFrame, rules: StudyRules
) -> DataFrame:
    """Return patient counts by label and the odds ratio for each code that matches no diagnosis group.

    Adds 0.5 to each cell of the 2x2 table (Haldane-Anscombe correction) to keep the ratio finite for rare codes.
    """
    label_lookup = Lookup.store(labels.select("patient_id", "label"))
    positives, negatives = label_lookup.rows.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    odds_ratio = (
        f"(positives_with + 0.5D) * ({negatives} - negatives_with + 0.5D)"
        f" / ((negatives_with + 0.5D) * ({positives} - positives_with + 0.5D))"
    )
    unmapped = diagnoses.where(
        F.expr("code != ''") & ~in_any_group("code", rules.diagnosis_groups)
    )
    return (
        label_lookup.join(unmapped.select("patient_id", "code").distinct())
        .groupBy("code")
        .agg(
            *named_exprs(
                positives_with="count_if(label = 1)",
                negatives_with="count_if(label = 0)",
            )
        )
        .selectExpr("*", f"{odds_ratio} AS odds_ratio")
    )
