"""Regional statistics of geolocated air-quality readings on Spark.

Raw statistics are cleaned, matched to region boundaries by an exact
point-in-polygon join built from Spark's own expressions, and summarised per
region, country and year.
"""
