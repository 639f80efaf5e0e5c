"""Split Bronze into Silver and quarantine: validation rules, the cleaning job and data quality audits."""
