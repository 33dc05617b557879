"""End-to-end pipelines that span multiple warehouse layers."""
