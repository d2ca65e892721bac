"""Jobs that fit a model on the train split, evaluate it on held-out images and save it.

Spark reduces the data to aggregates whose size depends only on the model; only these are collected to the driver.
"""
