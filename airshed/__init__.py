"""airshed: air-quality and satellite hotspot analytics as Spark DataFrame jobs.

The package turns raw ground-station readings, a reanalysis weather lattice,
satellite fire detections and monthly satellite rasters into daily and monthly
site panels, CPCB air quality indices, PM2.5 regression models and formaldehyde
(HCHO) hotspot reports.  Every operator is a lazy ``DataFrame -> DataFrame``
function built from Spark SQL expressions; the jobs in :mod:`airshed.plans`
compose them and write their side outputs to a shared workspace.
"""

__version__ = "0.1.0"
