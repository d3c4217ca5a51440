$redone_catalog
