"""Table builders and jobs: the cart and survey pipelines and their reports."""
