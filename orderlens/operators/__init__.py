"""DataFrame -> DataFrame operators and ML stages: rollups, reports, features, models, text, scoring."""
