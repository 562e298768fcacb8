"""Query plans: warehouse loading, reports and analytics built from the operators."""
