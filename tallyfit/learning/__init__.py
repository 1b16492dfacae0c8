"""Linear models of a numeric label: data loading, splitting, fitting, tuning and scoring."""
