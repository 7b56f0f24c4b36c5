"""Duration models: preprocessing, distributed fitting, scoring and storage."""
