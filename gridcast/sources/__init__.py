"""Readers and writers for the metering, covariate and calendar tables."""
