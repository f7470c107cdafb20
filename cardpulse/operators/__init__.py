"""DataFrame -> DataFrame operators of the monitoring job."""
