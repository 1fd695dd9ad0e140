"""Key columns used to group and compare facts."""

# Identifies a return: one organisation's submission for one reporting date.
RETURN_KEY = ["org_code", "ach_date"]

# Identifies a return per submitting account; the two string columns give each version's submission time.
SENDER_RETURN_KEY = ["org_code", "submit_user_id", "ach_date"]
SUBMIT_TIME_COLS = ["submit_date", "submit_time"]

# Identifies a field within a return, as named by the submitter.
FIELD_KEY = ["ind_code", "field_name"]

# Keys for a cell (one indicator of a return), its peer group and its time series.
CELL_KEY = ["org_code", "ach_date", "ind_code"]
PEER_KEY = ["ach_date", "ind_code"]
SERIES_KEY = ["org_code", "ind_code"]
