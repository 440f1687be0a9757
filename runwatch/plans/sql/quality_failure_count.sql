SELECT count(*) FILTER (WHERE status = 'FAIL') AS quality_failures FROM checks
