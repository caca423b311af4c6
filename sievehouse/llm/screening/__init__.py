"""Document screening: language identification, PII detection, license scanning and benchmark decontamination."""
