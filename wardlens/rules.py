"""Clinical definitions for a study, expressed as configuration so that new outcomes require no code changes."""

from collections import Counter
from dataclasses import dataclass, replace
from typing import Literal

PREFIX_LENGTH = 3


@dataclass(frozen=True)
class CodeGroup:
    """A named set of codes, matched exactly or by three-character prefix.

    Codes are compared as strings, so ``042`` does not match ``42``. If groups overlap, the first takes precedence.
    """

    name: str
    codes: tuple[str, ...] = ()
    prefixes: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if any(len(prefix) != PREFIX_LENGTH for prefix in self.prefixes):
            raise ValueError(
                f"the prefixes of {self.name} must have {PREFIX_LENGTH} characters"
            )

    def matches(self, code: str) -> bool:
        return code in self.codes or code[:PREFIX_LENGTH] in self.prefixes


def expand_prefix_ranges(*ranges: tuple[int, int]) -> tuple[str, ...]:
    """Expand inclusive ranges of numeric ICD-9 categories into zero-padded prefixes."""
    return tuple(
        f"{category:03d}" for start, end in ranges for category in range(start, end + 1)
    )


# Chart item IDs: systolic blood pressure, respiratory rate, heart rate, white blood cell count and potassium.
CHART_CONCEPTS = (
    CodeGroup("SBP", ("6", "51", "455", "6701", "220050", "220179")),
    CodeGroup("RR", ("219", "615", "618")),
    CodeGroup("HR", ("211", "220045")),
    CodeGroup("WBC", ("51300", "51301")),
    CodeGroup("Potassium", ("50822", "50971")),
)

# Chart item IDs for urine output.
URINE_OUTPUT = CodeGroup(
    "UO",
    (
        "55",
        "56",
        "57",
        "61",
        "65",
        "69",
        "85",
        "94",
        "96",
        "288",
        "405",
        "428",
        "473",
        "651",
        "715",
        "1922",
        "2042",
        "2068",
        "2111",
        "2119",
        "2130",
        "2366",
        "2463",
        "2507",
        "2510",
        "2592",
        "2676",
        "2810",
        "2859",
        "3053",
        "3175",
        "3462",
        "3519",
        "3966",
        "3987",
        "4132",
        "4253",
        "5927",
    ),
)

# Lab item IDs: bicarbonate, blood urea nitrogen and creatinine.
LAB_CONCEPTS = (
    CodeGroup("Bicarbonate", ("50803", "50804", "50882")),
    CodeGroup("BUN", ("51006",)),
    CodeGroup("CREATININE", ("50912",)),
)

# ICD-9 codes (without the decimal point) for septic shock and the stages of sepsis. Each is a separate feature.
SEPSIS_CODES = ("78552", "99590", "99591", "99592", "99593", "99594")

# ICD-9 comorbidity groups in priority order. The names are persisted as feature names, so do not change their spelling.
DIAGNOSIS_GROUPS = (
    CodeGroup("LiverOrCyrrhosis", prefixes=("571",)),
    CodeGroup(
        "ImmunoCompromised",
        codes=("2080", "V580", "V581", "V5865"),
        prefixes=("042", "202"),
    ),
    CodeGroup(
        "Hemtologicalmalignancy", prefixes=expand_prefix_ranges((200, 201), (203, 208))
    ),
    CodeGroup("ChroHF", prefixes=("428",)),
    CodeGroup("ChroOrganInsuf", codes=("5856", "51883")),
    CodeGroup("Diabetes", prefixes=("250",)),
    *(CodeGroup(code, codes=(code,)) for code in SEPSIS_CODES),
    CodeGroup(
        "Metastica carcinoma",
        prefixes=expand_prefix_ranges((140, 165), (170, 175), (179, 199)),
    ),
)


@dataclass(frozen=True)
class StudyRules:
    """Rules that define a study's labels, index time and the records eligible for features.

    Attributes:
        outcome_code: Diagnosis code that labels a patient positive.
        precursor_code: Diagnosis code that labels a patient positive when combined with sustained hypotension, if
            ``hypotension_is_outcome`` is set.
        low_pressure: Hypotension threshold. Readings of ``pressure_concept`` strictly below it are hypotensive.
        sustained_minutes: Duration that an episode must strictly exceed to count as sustained.
        lead_hours: Hours from a positive patient's index time to their first hypotensive reading.
        lookback_hours: Length of the window before the index time over which chart readings are averaged.
        labs_end_at_index: Whether to exclude lab results after the index time from the features.
        label_codes_are_features: Whether to include the outcome and precursor codes as features.
        fit_on_training_only: Whether to fit scaling and components on the training set only.
    """

    chart_concepts: tuple[CodeGroup, ...] = CHART_CONCEPTS
    lab_concepts: tuple[CodeGroup, ...] = LAB_CONCEPTS
    diagnosis_groups: tuple[CodeGroup, ...] = DIAGNOSIS_GROUPS
    outcome_code: str = "78552"
    precursor_code: str = "99592"
    pressure_concept: str = "SBP"
    low_pressure: float = 90.0
    sustained_minutes: int = 30
    lead_hours: int = 22
    lookback_hours: int = 30
    hypotension_is_outcome: bool = False
    labs_end_at_index: bool = False
    label_codes_are_features: bool = True
    fit_on_training_only: bool = False

    def __post_init__(self) -> None:
        sources = (self.chart_concepts, self.lab_concepts, self.diagnosis_groups)
        name_counts = Counter(
            name for groups in sources for name in {group.name for group in groups}
        )
        duplicate_names = sorted(
            name for name, count in name_counts.items() if count > 1
        )
        if duplicate_names:
            raise ValueError(
                f"feature names used by more than one source: {', '.join(duplicate_names)}"
            )
        for code in (self.outcome_code, self.precursor_code):
            if not any(group.matches(code) for group in self.diagnosis_groups):
                raise ValueError(
                    f"diagnosis {code} decides labels, so it must belong to a diagnosis group"
                )
        if self.lookback_hours < 1 or self.lead_hours < 0 or self.sustained_minutes < 0:
            raise ValueError(
                "the look-back must be positive, and lead time and episode duration not negative"
            )

    @property
    def feature_names(self) -> tuple[str, ...]:
        """All possible feature names, sorted by code point."""
        groups = (*self.chart_concepts, *self.lab_concepts, *self.diagnosis_groups)
        return tuple(sorted({group.name for group in groups}))


@dataclass(frozen=True)
class ModelSettings:
    """Training and validation settings for the risk model.

    Set ``solver`` to ``"optimizer"`` to minimize the SVM objective with Spark ML, or to ``"descent"`` to run exactly
    ``iterations`` gradient descent steps of size ``step_size / sqrt(t)``.
    """

    components: int = 10
    regularization: float = 0.1
    iterations: int = 100
    step_size: float = 2.0
    solver: Literal["optimizer", "descent"] = "optimizer"
    train_share: float = 0.6
    seed: int = 42

    def __post_init__(self) -> None:
        if self.solver not in ("optimizer", "descent"):
            raise ValueError(f"unknown solver {self.solver!r}")
        if (
            self.regularization <= 0
            or self.iterations < 1
            or not 0 < self.train_share <= 1
        ):
            raise ValueError(
                "regularization and iterations must be positive, and the train share within (0, 1]"
            )


# The original study design. The label leaks into the features, so its accuracy says little about real performance.
ORIGINAL = StudyRules()

# The same study without data leakage. Use this preset for real modelling.
CORRECTED = replace(
    ORIGINAL,
    chart_concepts=(*CHART_CONCEPTS, URINE_OUTPUT),
    hypotension_is_outcome=True,
    labs_end_at_index=True,
    label_codes_are_features=False,
    fit_on_training_only=True,
)

PRESETS = {"original": ORIGINAL, "corrected": CORRECTED}

DEFAULT_SETTINGS = ModelSettings()
