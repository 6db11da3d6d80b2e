"""Purchase model training and scoring with MLlib."""
