-- uses: described_lines
SELECT *, buyer.codice AS customer_code, article.codicearti AS article_code
FROM described_lines WHERE doc_type IN ('FA', 'FB', 'FI')
