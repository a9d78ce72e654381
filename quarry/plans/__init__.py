"""The jobs: one function per report, file conversion or table transfer, each with a run_* entry."""
