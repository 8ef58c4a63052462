"""DataFrame-to-DataFrame operators over the shipment log and its derived tables.

* ``parties``          node rule, per-role deduplication, attribute conflicts
* ``links``            weighted links, heads/downs/relays, rankings
* ``counts``           frequency tables by one column or pairs, and shares
* ``sheets``           count sheets: totals, shares, positions, checksums
* ``quality``          repeats, empty fields, unreadable times
* ``timeseries``       daily volumes, transit times, first shipments, sketches
* ``landing``          reports over landed log lines
* ``graph_algorithms`` components, hop depth, PageRank
* ``industry``         filling blank fine industries from shipping partners
* ``ordering``         positions within groups without one task per group
"""
