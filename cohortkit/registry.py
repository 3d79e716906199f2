"""Cardiology registry constants: column groups, bands, labels and validation rules."""

from cohortkit.functions.values import Bands

# Clinical columns recorded for each patient, in schema order. ``num`` is the diagnosed severity, 0 to 4.
CLINICAL_COLUMNS = tuple(
    "age sex cp trestbps chol fbs restecg thalch exang oldpeak slope ca thal num".split()
)
FINDINGS = CLINICAL_COLUMNS[:-1]
IDENTIFIERS = ("id", "dataset")
MEASURES = ("age", "trestbps", "chol", "thalch", "oldpeak")
FACTORS = ("sex", "cp", "fbs", "restecg", "exang", "slope", "ca", "thal")

# A blood pressure or cholesterol of 0 is impossible; sites use it as a sentinel for "not measured".
ZERO_IS_MISSING = ("trestbps", "chol")

# Features collected by nearly every site. Stored models and odds ratios use only these.
ROUTINE_CATEGORIES = ("sex", "cp", "fbs", "restecg", "exang", "slope")
ROUTINE_FEATURES = (*MEASURES, *ROUTINE_CATEGORIES)

# Both sets of bin edges are z-scores. The age labels do not represent actual ranges in years.
AGE_BANDS = Bands((-1.2, -0.6, 0.0, 0.6), ("<45", "45-50", "51-55", "56-60", "60+"))
CHOLESTEROL_BANDS = Bands(
    (-1.0, -0.3, 0.3, 1.0), ("Very Low", "Low", "Medium", "High", "Very High")
)

# Report labels, indexed by frequency-ordered category code (0, 1, 2, ...).
SEX_LABELS = ("Male", "Female")
PAIN_LABELS = ("Asymptomatic", "Non-Anginal Pain", "Atypical Angina", "Typical Angina")

# Maps the cohort operators' column names to those used in job output.
COHORT_COLUMN_ALIASES = {
    "rows": "patients",
    "known": "diagnosed",
    "cases": "disease_cases",
    "percent": "disease_percent",
}

# Raw chest pain values in clinical order, from asymptomatic to typical angina.
PAIN_TYPES = ("asymptomatic", "non-anginal", "atypical angina", "typical angina")

# Validation rules for admission records, keyed by rule name. Nulls pass every rule except ``id``.
ADMISSION_RULES = {
    "id": "id IS NOT NULL",
    "age": "age > 0",
    "sex": "sex IN ('Male', 'Female')",
    "trestbps": "trestbps >= 0",
    "chol": "chol >= 0",
    "ca": "ca BETWEEN 0 AND 3",
    "thal": "thal IN ('normal', 'fixed defect', 'reversible defect')",
    "num": "num BETWEEN 0 AND 4",
}

# A patient's latest record is chosen by examination time; the highest record id breaks ties between corrections.
RECORD_VERSION = ("recorded_at", "record_id")

LAB_IDENTIFIERS = ("panel_id", "id")
LAB_CATEGORIES = ("analyzer", "smoker", "drug_code", "referrer", "fasting", "hemolyzed")
