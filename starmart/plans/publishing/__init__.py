"""Jobs that publish the tables read by the dashboards."""
