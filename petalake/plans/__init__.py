"""End-to-end pipelines that orchestrate jobs from the other packages."""
