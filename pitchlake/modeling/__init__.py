"""Run-value models on MLlib: encoding, boosted trees, tuning, explanation, scoring."""
