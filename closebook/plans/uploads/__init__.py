"""Processing of files uploaded to the stage, including workbooks."""
