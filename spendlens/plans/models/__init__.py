"""Forecasts and other statistical models, each fitted on the cluster over all advertisers."""
