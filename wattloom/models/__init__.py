"""Power consumption models, with validation and explainability analyses."""
