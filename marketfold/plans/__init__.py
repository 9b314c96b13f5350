"""End-to-end jobs: feature builds, backfills, daily runs, training and scoring."""
