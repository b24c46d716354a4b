"""covermap: supplier-coverage analytics on Apache Spark.

For every primary care network (a group of GP practices) the library works
out how many member practices use each IT system supplier, what share EMIS
holds against TPP, and where each network sits on the British National Grid.
It also audits the raw inputs (monthly supplier extracts, the partner
membership sheet, network map features, crawled web pages and downloaded zip
bundles) and finds the download links that feed the weekly refresh.

Layout:

* ``sources``   readers and writers: parquet tables, zip bundles, XLSX
  sheets, CSV members, GeoJSON, maintained tables.
* ``functions`` column-level helpers: share and colour, British National
  Grid projection, date parsing, URL and HTML link helpers.
* ``operators`` DataFrame -> DataFrame building blocks grouped by domain.
* ``plans``     end-to-end jobs that read a folder of tables and return the
  result DataFrame; these are the entry points a scheduler runs.
* ``streaming`` Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
