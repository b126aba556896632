"""Operators that prepare text collections for language-model training, each as a Spark job."""
