"""DuckDB reference queries for code filtering and concept mapping."""

from wardlens.queries.loading_sql import CODE_LISTS, RELEVANT_DIAGNOSIS

LISTED_READINGS = f"""
SELECT kind, row_id, subject_id, itemid, charttime AS ts, valuenum AS value
FROM (SELECT 'chart' AS kind, * FROM chart_events UNION ALL BY NAME SELECT 'lab' AS kind, * FROM lab_events)
SEMI JOIN ({CODE_LISTS}) ON list_name = kind AND code = itemid
WHERE charttime IS NOT NULL AND isfinite(valuenum)
"""

SELECTED_DIAGNOSES = f"""
SELECT row_id, subject_id, icd9_code FROM (SELECT *, icd9_code AS code FROM diagnoses) WHERE {RELEVANT_DIAGNOSIS}
"""

# Maps an ICD-9 code to its comorbidity group.
DIAGNOSIS_GROUP = """CASE
    WHEN code LIKE '571%' THEN 'LiverOrCyrrhosis'
    WHEN code IN ('2080', 'V580', 'V581', 'V5865') OR regexp_matches(code, '^(042|202)') THEN 'ImmunoCompromised'
    WHEN regexp_matches(code, '^20[0-8]') THEN 'Hemtologicalmalignancy'
    WHEN code LIKE '428%' THEN 'ChroHF'
    WHEN code IN ('5856', '51883') THEN 'ChroOrganInsuf'
    WHEN code LIKE '250%' THEN 'Diabetes'
    WHEN regexp_full_match(code, '78552|9959[0-4]') THEN code
    WHEN regexp_matches(code, '^1([4589][0-9]|[67][0-5]|79)') THEN 'Metastica carcinoma'
END"""

# Maps a chart item ID to its concept, including urine output.
CHART_CONCEPT = """CASE
    WHEN code IN ('6', '51', '455', '6701', '220050', '220179') THEN 'SBP'
    WHEN code IN ('219', '615', '618') THEN 'RR'
    WHEN code IN ('211', '220045') THEN 'HR'
    WHEN code IN ('51300', '51301') THEN 'WBC'
    WHEN code IN ('50822', '50971') THEN 'Potassium'
    WHEN code IN (
        '55', '56', '57', '61', '65', '69', '85', '94', '96', '288', '405', '428', '473', '651', '715', '1922',
        '2042', '2068', '2111', '2119', '2130', '2366', '2463', '2507', '2510', '2592', '2676', '2810', '2859',
        '3053', '3175', '3462', '3519', '3966', '3987', '4132', '4253', '5927'
    ) THEN 'UO'
END"""

# Maps a lab item ID to its concept.
LAB_CONCEPT = """CASE
    WHEN code IN ('50803', '50804', '50882') THEN 'Bicarbonate'
    WHEN code = '51006' THEN 'BUN'
    WHEN code = '50912' THEN 'CREATININE'
END"""

GROUPED_DIAGNOSES = f"""
SELECT row_id, subject_id, {DIAGNOSIS_GROUP} AS diagnosis_group
FROM (SELECT *, icd9_code AS code FROM diagnoses) WHERE diagnosis_group IS NOT NULL
"""

CHART_READINGS_WITH_URINE = f"""
SELECT row_id, subject_id, {CHART_CONCEPT} AS concept, charttime AS ts, valuenum AS value
FROM (SELECT *, itemid AS code FROM chart_events) WHERE concept IS NOT NULL AND ts IS NOT NULL AND isfinite(valuenum)
"""

CHART_READINGS = f"SELECT * FROM ({CHART_READINGS_WITH_URINE}) WHERE concept != 'UO'"

LAB_READINGS = f"""
SELECT row_id, subject_id, {LAB_CONCEPT} AS concept, charttime AS ts, valuenum AS value
FROM (SELECT *, itemid AS code FROM lab_events) WHERE concept IS NOT NULL AND ts IS NOT NULL AND isfinite(valuenum)
"""

ALL_READINGS = f"{CHART_READINGS} UNION ALL {LAB_READINGS}"

PRESSURES = f"SELECT row_id, subject_id, ts, value FROM ({CHART_READINGS}) WHERE concept = 'SBP'"

LAB_OBSERVATIONS = f"SELECT subject_id, concept AS feature, value FROM ({LAB_READINGS})"
