$verdicts
