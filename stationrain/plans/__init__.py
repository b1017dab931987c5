"""End-to-end jobs: backfill, enrichment, top-up, training, evaluation, scoring."""
