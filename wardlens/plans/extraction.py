"""Filter full hospital exports down to the three small extracts that a study reads."""

from pyspark.sql import DataFrame

from wardlens.operators.concepts import filter_by_allow_list, filter_by_code_groups
from wardlens.records import KINDS, Records
from wardlens.rules import ORIGINAL, StudyRules
from wardlens.sinks.extracts import write_extracts
from wardlens.sources.extracts import ExtractPaths


def cut_extracts(
    records: Records,
    chart_codes: DataFrame,
    lab_codes: DataFrame,
    root: str,
    rules: StudyRules = ORIGINAL,
    merge: bool = False,
) -> ExtractPaths:
    """Write allow-listed readings and relevant diagnoses under ``root``, overwriting any previous output.

    Returns the paths of the three directories or, with ``merge``, of three merged files with the same lines.
    """
    filtered = Records(
        filter_by_allow_list(records.chart, chart_codes),
        filter_by_allow_list(records.labs, lab_codes),
        filter_by_code_groups(records.diagnoses, rules.diagnosis_groups),
    )
    outputs = write_extracts(dict(zip(KINDS, filtered)), root, merge)
    return ExtractPaths(
        *(outputs[kind].merged_file or outputs[kind].folder for kind in KINDS)
    )
