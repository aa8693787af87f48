${_readmission_links}
