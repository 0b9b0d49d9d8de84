"""Column expressions shared by the jobs: calendar keys, feed parsing, text normalisation."""
