"""Constants for the labels and codes used in the input feeds and published files."""

# Output placeholders for a missing string, a suppressed count and an empty list of issues.
UNALLOCATED = "UNALLOCATED"
MASK = "*"
NO_ISSUES = "No Issues"

# Measure types. A PCA counts people removed from a cohort for personal reasons.
NUMERATOR = "Numerator"
DENOMINATOR = "Denominator"
PCA = "PCA"
EXCLUSION = "Exclusion"

# Sentinel for a missing value in the metadata.
NOT_APPLICABLE = "n/a"

# Flags marking the current and superseded versions of a submission.
CURRENT = "Y"
SUPERSEDED = "N"

# Prescribing setting code that identifies a practice in the organisation register.
PRACTICE_SETTING = 4

# Feed layouts: current and legacy.
NEW = "new"
OLD = "old"
