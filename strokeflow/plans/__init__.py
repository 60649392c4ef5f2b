"""The named batch jobs and reports."""
