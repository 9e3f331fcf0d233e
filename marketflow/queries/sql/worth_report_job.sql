-- uses: metric_report_lines
SELECT * FROM metric_report_lines
