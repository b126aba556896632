"""Reading and writing: typed tables with appends and atomic replacement, CSV, shapefiles, JDBC, GeoJSON."""
