"""Ready-to-run jobs, report suites, ad-hoc SQL reports and result writing."""
