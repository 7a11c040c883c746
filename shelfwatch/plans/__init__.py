"""Table jobs: staging, silver facts, gold scores, reports and checks."""
