"""Table definitions and the pipelines that build, test and document them."""
