"""Preparation of a text corpus for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame with
its own parameters.  ``queries`` applies the operators to a folder of tables,
``job(spark, tables_dir)``, like the jobs of the rest of the package.

Texts are split into words and hashed for a whole Arrow batch at a time
(``words``), so operators that need word windows read each text once and stay
in numpy.  Nothing outside this sub-package imports it.
"""
